SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level FROM ${latest_plays}
