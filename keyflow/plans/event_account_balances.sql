-- Per user over events: rows, value in cents summed, latest ts as UTC text.
WITH e AS (
    SELECT user_id, coalesce(round(value * 100.0)::BIGINT, 0) AS amount, floor(epoch_us(ts) / 1000)::BIGINT AS ms
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), b AS (SELECT user_id, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, max(ms) AS t FROM e GROUP BY user_id)
SELECT user_id, count, balance,
       strftime(make_timestamp(greatest(t, 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(t, 0) % 1000 <> 0 THEN '.' || lpad((greatest(t, 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS time FROM b
