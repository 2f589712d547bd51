-- Purchases per buyer.
SELECT user_key, count(*)::BIGINT AS purchases FROM (
    SELECT DISTINCT topic_partition, record_offset, user_key FROM purchase_events
    WHERE user_key IS NOT NULL AND purchase IS NOT NULL
) GROUP BY user_key
