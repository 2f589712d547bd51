-- Purchases with the profile of their own time, or null if the buyer is deleted by now.
WITH {purchases_with_profiles}, deleted AS (
    SELECT user_key FROM live WHERE profile IS NULL
)
SELECT topic_partition, record_offset, user_key,
       'Purchase=' || purchase || ',UserInfo=' ||
       CASE WHEN profile IS NULL OR user_key IN (FROM deleted) THEN 'null' ELSE '[' || profile || ']' END AS enriched,
       profile IS NOT NULL AND user_key IN (FROM deleted) AS erased
FROM at_time
