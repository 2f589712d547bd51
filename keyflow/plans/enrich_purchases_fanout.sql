-- Left enrichment with a matched flag; matched rows form the inner output.
WITH {purchases_with_profiles}
SELECT topic_partition, record_offset, user_key, CASE WHEN profile IS NOT NULL THEN 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS enriched, matched FROM final
