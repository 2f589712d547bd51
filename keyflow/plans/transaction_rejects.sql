-- Records the balance job cannot apply, with the first reason that applies.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
SELECT topic_partition, record_offset, customer_key, payload, reason FROM v WHERE reason IS NOT NULL
