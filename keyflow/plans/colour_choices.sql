-- Valid (user, colour) choices, one per distinct record.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, line FROM colour_votes
)
SELECT topic_partition, record_offset, record_ts,
       lower(string_split(line, ',')[1]) AS "user",
       lower(string_split(line, ',')[2]) AS colour
FROM recs
WHERE contains(line, ',') AND lower(string_split(line, ',')[2]) IN ('red', 'green', 'blue')
