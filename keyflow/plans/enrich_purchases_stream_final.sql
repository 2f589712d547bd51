-- Delivered day by day, every purchase still gets the profile of its own time.
WITH {purchases_with_profiles}
SELECT topic_partition, record_offset, user_key, CASE WHEN profile IS NOT NULL THEN 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS enriched,
       profile IS NOT NULL AS matched FROM at_time
