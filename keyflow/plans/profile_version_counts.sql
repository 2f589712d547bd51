-- Per user: records, deletes and the producer-time span.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL
)
SELECT user_key, count(*)::BIGINT AS changes, count(*) FILTER (WHERE profile IS NULL)::BIGINT AS deletes,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM recs GROUP BY user_key
