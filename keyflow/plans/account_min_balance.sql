-- Lowest running balance per customer and the first record reaching it.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, r AS (
    SELECT topic_partition, record_offset, customer_key,
           sum(amount) OVER (PARTITION BY customer_key ORDER BY record_offset, topic_partition
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
    FROM ok
)
SELECT customer_key, bal::BIGINT AS min_balance, topic_partition, record_offset FROM r
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY bal, record_offset, topic_partition) = 1
