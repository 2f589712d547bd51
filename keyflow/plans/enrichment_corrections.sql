-- Purchases whose profile at purchase time reads otherwise than the current one.
WITH buys AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, purchase FROM purchase_events
    WHERE user_key IS NOT NULL AND purchase IS NOT NULL
), recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL
), live AS (
    SELECT user_key, profile FROM recs
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY record_offset DESC, topic_partition DESC) = 1
), both_profiles AS (
    SELECT b.*, l.profile AS now,
           (SELECT c.profile FROM recs c WHERE c.user_key = b.user_key AND c.record_ts <= b.record_ts
            ORDER BY c.record_ts DESC, c.record_offset DESC, c.topic_partition DESC LIMIT 1) AS at_time
    FROM buys b LEFT JOIN live l USING (user_key)
), texts AS (
    SELECT topic_partition, record_offset, user_key,
           'Purchase=' || purchase || ',UserInfo=' || coalesce('[' || at_time || ']', 'null') AS enriched_then,
           'Purchase=' || purchase || ',UserInfo=' || coalesce('[' || now || ']', 'null') AS enriched_now
    FROM both_profiles
)
SELECT * FROM texts WHERE enriched_then <> enriched_now
