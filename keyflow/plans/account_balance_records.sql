-- Current balances as JSON records keyed by customer.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, b AS (
    SELECT customer_key, count(*)::BIGINT AS c, sum(amount)::BIGINT AS bal, max(time_ms) AS t FROM ok GROUP BY customer_key
)
SELECT customer_key AS key,
       '{"count":' || c || ',"balance":' || bal || ',"time":"' || strftime(make_timestamp(greatest(t, 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(t, 0) % 1000 <> 0 THEN '.' || lpad((greatest(t, 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' || '"}' AS value
FROM b
