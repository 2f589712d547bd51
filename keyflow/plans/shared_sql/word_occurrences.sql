-- Every word occurrence with its record and its place in the line.
recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, line FROM text_lines WHERE line IS NOT NULL
), low AS (
    SELECT topic_partition, record_offset, record_ts, lower(replace(line, 'İ', 'i' || chr(775))) AS l,
           regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+$', '') AS body FROM recs
), toks AS (
    SELECT topic_partition, record_offset, record_ts,
           CASE WHEN l = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[^a-z0-9_]+') END AS t
    FROM low
), occ AS (
    SELECT topic_partition, record_offset, record_ts, (i - 1)::INTEGER AS token_pos, t[i] AS word
    FROM (SELECT topic_partition, record_offset, record_ts, t, generate_subscripts(t, 1) AS i FROM toks)
)
