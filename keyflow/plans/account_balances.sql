-- Per-customer count, balance and latest time (floored at the epoch) over valid, distinct records.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
SELECT customer_key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance,
       strftime(make_timestamp(greatest(max(time_ms), 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(max(time_ms), 0) % 1000 <> 0 THEN '.' || lpad((greatest(max(time_ms), 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS time
FROM ok GROUP BY customer_key
