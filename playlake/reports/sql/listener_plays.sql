SELECT * FROM ${identified_plays} WHERE user_id IS NOT NULL AND start_time IS NOT NULL
