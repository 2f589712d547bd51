-- Balance topic updates: one JSON record per valid transaction.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, r AS (
    SELECT topic_partition, record_offset, customer_key,
           count(*) OVER w AS c, sum(amount) OVER w AS bal, max(time_ms) OVER w AS t
    FROM ok
    WINDOW w AS (PARTITION BY customer_key ORDER BY record_offset, topic_partition ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT topic_partition, record_offset, customer_key AS key,
       '{"count":' || c || ',"balance":' || bal::BIGINT || ',"time":"' || strftime(make_timestamp(greatest(t, 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(t, 0) % 1000 <> 0 THEN '.' || lpad((greatest(t, 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' || '"}' AS value
FROM r
