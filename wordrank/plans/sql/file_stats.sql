WITH s AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE text IS NULL) AS null_lines,
    coalesce(sum(len(regexp_extract_all(text, '[^ \t\n\r\f]+'))), 0) AS tokens FROM corpus_lines GROUP BY file_id),
v AS (SELECT file_id, count(DISTINCT w) AS distinct_words FROM (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM corpus_lines) GROUP BY file_id)
SELECT f.file_id, f.path, coalesce(s.lines, 0) AS lines, coalesce(s.null_lines, 0) AS null_lines,
  CAST(coalesce(s.tokens, 0) AS BIGINT) AS tokens, coalesce(v.distinct_words, 0) AS distinct_words
FROM corpus_files f LEFT JOIN s USING (file_id) LEFT JOIN v USING (file_id)
