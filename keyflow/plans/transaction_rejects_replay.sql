-- Balances over valid transactions and those whose only fault is their time, which then is the producer time.
WITH {decoded_transactions}, applied AS (
    SELECT customer_key, amount, reason, coalesce(time_ms, epoch_us(record_ts) // 1000) AS ms FROM v
    WHERE reason IS NULL OR reason = 'bad_time'
), folded AS (
    SELECT customer_key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, greatest(max(ms), 0) AS ms,
           count(reason)::BIGINT AS replayed
    FROM applied GROUP BY customer_key
)
SELECT customer_key, count, balance, strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ms % 1000 <> 0 THEN '.' || lpad((ms % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS time, replayed
FROM folded
