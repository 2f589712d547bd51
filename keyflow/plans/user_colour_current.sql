-- Each user's last valid choice by (offset, partition).
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, line FROM colour_votes
), ch AS (
    SELECT topic_partition, record_offset,
           lower(string_split(line, ',')[1]) AS "user",
           lower(string_split(line, ',')[2]) AS colour
    FROM recs
    WHERE contains(line, ',') AND lower(string_split(line, ',')[2]) IN ('red', 'green', 'blue')
)
SELECT "user", colour, topic_partition, record_offset FROM ch
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY record_offset DESC, topic_partition DESC) = 1
