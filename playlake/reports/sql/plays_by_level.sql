SELECT level, count(*) AS plays FROM ${clean_plays} WHERE level IS NOT NULL GROUP BY level
