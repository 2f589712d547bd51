-- Word counts per producer source key; null keys form one group.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_key, line FROM text_lines WHERE line IS NOT NULL
), low AS (
    SELECT record_key, lower(replace(line, 'İ', 'i' || chr(775))) AS l, regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+$', '') AS body FROM recs
), toks AS (
    SELECT record_key,
           CASE WHEN l = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[^a-z0-9_]+') END AS t
    FROM low
)
SELECT record_key, w AS word, count(*)::BIGINT AS count
FROM (SELECT record_key, unnest(t) AS w FROM toks)
GROUP BY record_key, w
