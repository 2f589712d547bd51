-- Null lines, and lines with a comma but fewer than two fields after dropping trailing empty ones.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, record_ts, line FROM colour_votes
), r AS (
    SELECT *, regexp_replace(line, ',+$', '') AS kept FROM recs
)
SELECT topic_partition, record_offset, record_ts, line,
       CASE WHEN line IS NULL THEN 'null_line' ELSE 'missing_field' END AS reason
FROM r
WHERE line IS NULL
   OR (contains(line, ',') AND (CASE WHEN kept = '' THEN 0 ELSE len(string_split(kept, ',')) END) < 2)
