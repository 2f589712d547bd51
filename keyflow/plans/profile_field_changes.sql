-- Each field whose value differs between a user's profile record and the one before it.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, user_key, profile FROM profile_changes
    WHERE user_key IS NOT NULL
), pairs AS (
    SELECT *, lag(profile) OVER (PARTITION BY user_key ORDER BY record_offset, topic_partition) AS before FROM recs
), pieces AS (
    SELECT topic_partition, record_offset, record_ts, user_key, 'old' AS side,
           unnest(string_split(before, ',')) AS piece, generate_subscripts(string_split(before, ','), 1) AS i FROM pairs
    UNION ALL
    SELECT topic_partition, record_offset, record_ts, user_key, 'new' AS side,
           unnest(string_split(profile, ',')) AS piece, generate_subscripts(string_split(profile, ','), 1) AS i FROM pairs
), fields AS (
    SELECT topic_partition, record_offset, record_ts, user_key, substr(piece, 1, strpos(piece, '=') - 1) AS field,
           arg_max(substr(piece, strpos(piece, '=') + 1), i) FILTER (side = 'old') AS old_value,
           arg_max(substr(piece, strpos(piece, '=') + 1), i) FILTER (side = 'new') AS new_value
    FROM pieces WHERE contains(piece, '=') GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
