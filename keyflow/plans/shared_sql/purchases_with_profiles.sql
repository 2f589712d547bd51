-- Purchases with their buyer's final profile (final) and that of their own time (at_time).
buys AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, purchase FROM purchase_events
    WHERE user_key IS NOT NULL AND purchase IS NOT NULL
), recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL
), live AS (
    SELECT user_key, profile FROM recs
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY record_offset DESC, topic_partition DESC) = 1
), final AS (
    SELECT b.topic_partition, b.record_offset, b.record_ts, b.user_key, b.purchase, l.profile,
           l.profile IS NOT NULL AS matched
    FROM buys b LEFT JOIN live l USING (user_key)
), at_time AS (
    SELECT b.topic_partition, b.record_offset, b.record_ts, b.user_key, b.purchase,
           (SELECT c.profile FROM recs c WHERE c.user_key = b.user_key AND c.record_ts <= b.record_ts
            ORDER BY c.record_ts DESC, c.record_offset DESC, c.topic_partition DESC LIMIT 1) AS profile
    FROM buys b
)
