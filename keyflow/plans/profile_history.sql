-- Each profile version with its period: from its record to the user's next record.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL
), periods AS (
    SELECT *, lead(record_ts) OVER (
        PARTITION BY user_key ORDER BY record_ts, record_offset, topic_partition
    ) AS valid_to
    FROM recs
)
SELECT user_key, record_ts AS valid_from, valid_to, profile, topic_partition, record_offset FROM periods
WHERE profile IS NOT NULL AND (valid_to IS NULL OR valid_to > record_ts)
