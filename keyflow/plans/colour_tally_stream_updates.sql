-- After each day: the colours that are new in the tally or whose number of users changed.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, line FROM season_votes
), choices AS (
    SELECT topic_partition, record_offset, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           lower(split_part(line, ',', 1)) AS user, lower(split_part(line, ',', 2)) AS colour
    FROM recs WHERE lower(split_part(line, ',', 2)) IN ('red', 'green', 'blue')
), days AS (
    SELECT DISTINCT day FROM choices
), held AS (
    SELECT d.day, c.user, arg_max(c.colour, (c.record_offset, c.topic_partition)) AS colour
    FROM days d JOIN choices c ON c.day <= d.day GROUP BY d.day, c.user
), known AS (
    SELECT DISTINCT d.day, c.colour FROM days d JOIN choices c ON c.day <= d.day
), tally AS (
    SELECT k.day, k.colour, count(h.user)::BIGINT AS count
    FROM known k LEFT JOIN held h ON h.day = k.day AND h.colour = k.colour GROUP BY k.day, k.colour
)
SELECT day, colour, count FROM tally
QUALIFY count IS DISTINCT FROM lag(count) OVER (PARTITION BY colour ORDER BY day)
