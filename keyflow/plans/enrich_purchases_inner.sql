-- Purchases whose buyer has a live final profile.
WITH {purchases_with_profiles}
SELECT topic_partition, record_offset, user_key, CASE WHEN profile IS NOT NULL THEN 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS enriched FROM final WHERE matched
