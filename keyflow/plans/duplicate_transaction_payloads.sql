-- Identical payloads under one key at two or more distinct record positions.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, customer_key, payload FROM bank_transactions
    WHERE customer_key IS NOT NULL AND payload IS NOT NULL
)
SELECT customer_key, payload, count(*)::BIGINT AS records FROM recs
GROUP BY customer_key, payload HAVING count(*) >= 2
