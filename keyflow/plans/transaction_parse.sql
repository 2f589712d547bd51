-- Decoded transactions: every record with a JSON object payload holding amount and a valid time.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
SELECT topic_partition, record_offset, record_ts, customer_key,
       CASE WHEN json_type(obj, '$.name') = 'VARCHAR' THEN json_extract_string(obj, '$.name') END AS name,
       amount, make_timestamp(time_ms * 1000)::TIMESTAMPTZ AS time
FROM v WHERE obj IS NOT NULL AND amount IS NOT NULL AND time_ms IS NOT NULL
