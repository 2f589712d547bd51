-- Per UTC day, the 20 words whose count rose most over the day before.
WITH {word_occurrences}, daily AS (
    SELECT CAST(timezone('UTC', record_ts) AS DATE) AS day, word, count(*)::BIGINT AS count FROM occ GROUP BY 1, 2
), risen AS (
    SELECT d.day, d.word, d.count, coalesce(p.count, 0)::BIGINT AS previous_count
    FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day = d.day - 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count - previous_count DESC, word)::INTEGER AS rank,
       word, count, previous_count
FROM risen WHERE count > previous_count QUALIFY rank <= 20
