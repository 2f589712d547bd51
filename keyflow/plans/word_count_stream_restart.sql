-- Each word's occurrences before the stop and in all.
WITH {word_occurrences}
SELECT word, count(*) FILTER (record_ts < TIMESTAMPTZ '2026-03-16 00:00:00Z')::BIGINT AS count_at_stop, count(*)::BIGINT AS count
FROM occ GROUP BY word
