-- However the days are grouped into batches, the history equals that of the batch job.
WITH {word_occurrences}
SELECT topic_partition, record_offset, token_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY record_ts, topic_partition, record_offset, token_pos)::BIGINT AS count
FROM occ
