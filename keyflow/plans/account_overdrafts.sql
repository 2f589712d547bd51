-- Transactions taking the running balance from zero or above to below zero.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, r AS (
    SELECT topic_partition, record_offset, customer_key, amount,
           sum(amount) OVER (PARTITION BY customer_key ORDER BY record_offset, topic_partition
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
    FROM ok
)
SELECT topic_partition, record_offset, customer_key, (after - amount)::BIGINT AS balance_before, after::BIGINT AS balance_after
FROM r WHERE after - amount >= 0 AND after < 0
