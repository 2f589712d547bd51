-- The profile table over records produced before 2026-03-16T00:00:00Z.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL AND record_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
), last AS (
    SELECT * FROM recs
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY record_offset DESC, topic_partition DESC) = 1
)
SELECT user_key, profile, topic_partition, record_offset, record_ts FROM last WHERE profile IS NOT NULL
