-- The JSON values of the non-blank `lines`, one per array element; null for invalid JSON.
WITH parsed AS (
    SELECT line, CASE WHEN json_valid(line) THEN line::JSON END AS whole
    FROM lines
    WHERE regexp_matches(line, '[^[:space:]]')
)
SELECT line, unnest(CASE WHEN json_type(whole) = 'ARRAY' THEN json_extract(whole, '$[*]') ELSE [whole] END) AS value
FROM parsed
