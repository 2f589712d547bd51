-- Users whose last record is a delete.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL
), last AS (
    SELECT * FROM recs
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY record_offset DESC, topic_partition DESC) = 1
)
SELECT user_key, topic_partition, record_offset, record_ts FROM last WHERE profile IS NULL
