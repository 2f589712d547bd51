-- Per UTC day: purchases, matched on the final table and at purchase time.
WITH {purchases_with_profiles}
SELECT CAST(timezone('UTC', f.record_ts) AS DATE) AS day, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE f.matched)::BIGINT AS matched,
       count(*) FILTER (WHERE a.profile IS NOT NULL)::BIGINT AS matched_asof
FROM final f JOIN at_time a USING (topic_partition, record_offset)
GROUP BY 1
