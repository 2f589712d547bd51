-- Users per colour by latest valid choice; colours ever chosen keep a row, possibly 0.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, line FROM colour_votes
), ch AS (
    SELECT topic_partition, record_offset,
           lower(string_split(line, ',')[1]) AS "user",
           lower(string_split(line, ',')[2]) AS colour
    FROM recs
    WHERE contains(line, ',') AND lower(string_split(line, ',')[2]) IN ('red', 'green', 'blue')
), cur AS (
    SELECT "user", colour FROM ch
    QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY record_offset DESC, topic_partition DESC) = 1
)
SELECT e.colour, coalesce(n, 0)::BIGINT AS count
FROM (SELECT DISTINCT colour FROM ch) e
LEFT JOIN (SELECT colour, count(*) AS n FROM cur GROUP BY colour) c USING (colour)
