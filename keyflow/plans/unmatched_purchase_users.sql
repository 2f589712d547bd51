-- Buyers without a live profile, and whether they were ever profiled.
WITH {purchases_with_profiles}
SELECT user_key, count(*)::BIGINT AS purchases,
       user_key IN (SELECT user_key FROM recs) AS ever_profiled
FROM final WHERE NOT matched GROUP BY user_key
