-- Per topic table and partition: rows, distinct records, extra copies and offset range.
WITH t AS (
    SELECT 'text_lines' AS table_name, topic_partition, record_offset FROM text_lines
    UNION ALL SELECT 'colour_votes', topic_partition, record_offset FROM colour_votes
    UNION ALL SELECT 'bank_transactions', topic_partition, record_offset FROM bank_transactions
    UNION ALL SELECT 'profile_changes', topic_partition, record_offset FROM profile_changes
    UNION ALL SELECT 'purchase_events', topic_partition, record_offset FROM purchase_events
)
SELECT table_name, topic_partition, count(*)::BIGINT AS rows, count(DISTINCT record_offset)::BIGINT AS records,
       (count(*) - count(DISTINCT record_offset))::BIGINT AS extra_copies,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset
FROM t GROUP BY table_name, topic_partition
