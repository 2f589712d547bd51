-- Every tally change: -1 for the colour a user leaves, +1 for the one joined, with running counts.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, line FROM colour_votes
), ch AS (
    SELECT topic_partition, record_offset,
           lower(string_split(line, ',')[1]) AS "user",
           lower(string_split(line, ',')[2]) AS colour
    FROM recs
    WHERE contains(line, ',') AND lower(string_split(line, ',')[2]) IN ('red', 'green', 'blue')
), prev AS (
    SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY record_offset, topic_partition) AS before
    FROM ch
), signed AS (
    SELECT topic_partition, record_offset, before AS colour, -1 AS delta FROM prev
    WHERE before IS NOT NULL AND before <> colour
    UNION ALL
    SELECT topic_partition, record_offset, colour, 1 AS delta FROM prev
    WHERE before IS NULL OR before <> colour
)
SELECT topic_partition, record_offset, colour, delta::INTEGER AS delta,
       sum(delta) OVER (PARTITION BY colour ORDER BY record_offset, topic_partition
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM signed
