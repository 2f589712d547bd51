-- Balances over records produced before 2026-03-16T00:00:00Z.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, customer_key, payload FROM bank_transactions WHERE record_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
), j AS (
    SELECT *,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN payload END AS obj
    FROM recs
), f AS (
    SELECT *,
           json_type(obj, '$.amount') AS amount_type,
           CASE WHEN json_type(obj, '$.time') = 'VARCHAR' THEN json_extract_string(obj, '$.time') END AS time_text
    FROM j
), d AS (
    SELECT *,
           CASE WHEN amount_type IS NULL THEN NULL
                WHEN amount_type IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST(json_extract_string(obj, '$.amount') AS BIGINT), 0)
                WHEN amount_type = 'DOUBLE' THEN coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(obj, '$.amount') AS DECIMAL(38, 9))) AS BIGINT), 0)
                WHEN amount_type = 'BOOLEAN' THEN CASE WHEN json_extract_string(obj, '$.amount') = 'true' THEN 1 ELSE 0 END
                WHEN amount_type = 'VARCHAR' THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(obj, '$.amount')) AS DECIMAL(38, 9))) AS BIGINT), 0)
                ELSE 0 END AS amount,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                THEN epoch_ms(TRY_CAST(substr(time_text, 1, 10) || ' ' || substr(time_text, 12, 8) || '.' ||
                     rpad(substr(regexp_extract(time_text, '\.(\d+)Z', 1), 1, 3), 3, '0') AS TIMESTAMP)) END AS time_ms
    FROM f
), v AS (
    SELECT *,
           CASE WHEN customer_key IS NULL THEN 'null_key'
                WHEN payload IS NULL THEN 'null_payload'
                WHEN obj IS NULL THEN 'bad_json'
                WHEN amount IS NULL THEN 'missing_amount'
                WHEN time_ms IS NULL THEN 'bad_time' END AS reason
    FROM d
), ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
SELECT customer_key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance,
       strftime(make_timestamp(greatest(max(time_ms), 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(max(time_ms), 0) % 1000 <> 0 THEN '.' || lpad((greatest(max(time_ms), 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS time
FROM ok GROUP BY customer_key
