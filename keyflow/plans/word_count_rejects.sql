-- Text-line records with a null line.
SELECT DISTINCT topic_partition, record_offset, record_ts, record_key, 'null_line' AS reason
FROM text_lines WHERE line IS NULL
