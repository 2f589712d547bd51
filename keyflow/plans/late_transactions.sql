-- Transactions dated before the latest time among earlier transactions of the key.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, r AS (
    SELECT topic_partition, record_offset, customer_key, time_ms,
           greatest(coalesce(max(time_ms) OVER (PARTITION BY customer_key ORDER BY record_offset, topic_partition
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS prior_ms
    FROM ok
)
SELECT topic_partition, record_offset, customer_key,
       make_timestamp(time_ms * 1000)::TIMESTAMPTZ AS time, make_timestamp(prior_ms * 1000)::TIMESTAMPTZ AS prior_time
FROM r WHERE time_ms < prior_ms
