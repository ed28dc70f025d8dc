-- The part of license_labels that the phrases decide.
WITH phrases (phrase, label) AS (
    VALUES
        (['gnu', 'general', 'public', 'license'], 'gpl'),
        (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'),
        (['mit', 'license'], 'mit')
),
split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, label, unnest([i for i in range(len(words)) if words[i + 1 : i + len(phrase)] = phrase]) AS word
    FROM split JOIN phrases ON list_has_all(words, phrase)
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(word) AS n_base,
    min(word) AS first_word,
    max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY ALL
