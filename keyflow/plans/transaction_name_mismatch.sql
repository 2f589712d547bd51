-- Transactions whose payload name is missing, not a string, or differs from the key.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, n AS (
    SELECT topic_partition, record_offset, customer_key,
           CASE WHEN json_type(obj, '$.name') = 'VARCHAR' THEN json_extract_string(obj, '$.name') END AS name
    FROM v WHERE customer_key IS NOT NULL AND obj IS NOT NULL
)
SELECT * FROM n WHERE name IS NULL OR name <> customer_key
