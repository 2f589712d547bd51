-- Each user's last record, without deletes more than 24 hours older than the cleaning.
WITH recs AS (
    SELECT * FROM profile_changes WHERE user_key IS NOT NULL
), last AS (
    SELECT * FROM recs
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY record_offset DESC, topic_partition DESC) = 1
)
SELECT topic_partition, record_offset, record_ts, user_key, profile FROM last
WHERE profile IS NOT NULL OR record_ts >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
