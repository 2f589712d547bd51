-- Word counts over documents, one record per text.
WITH low AS (
    SELECT lower(replace(text, 'İ', 'i' || chr(775))) AS l, regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[^a-z0-9_]+$', '') AS body
    FROM documents WHERE text IS NOT NULL
), toks AS (
    SELECT CASE WHEN l = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[^a-z0-9_]+') END AS t
    FROM low
)
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(t) AS w FROM toks)
GROUP BY w
