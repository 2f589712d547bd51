-- Running count of each word after every occurrence, in (record_ts, partition, offset, position) order.
WITH {word_occurrences}
SELECT topic_partition, record_offset, token_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY record_ts, topic_partition, record_offset, token_pos)::BIGINT AS count
FROM occ
