-- Purchases whose buyer had a live profile at the purchase's producer time.
WITH {purchases_with_profiles}
SELECT topic_partition, record_offset, user_key, CASE WHEN profile IS NOT NULL THEN 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS enriched FROM at_time WHERE profile IS NOT NULL
