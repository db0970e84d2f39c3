SELECT count(*) AS rows, count(DISTINCT line_id) AS distinct_lines,
  coalesce(sum(len(regexp_extract_all(text, '[^ \t\n\r\f]+'))), 0) AS tokens,
  (SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM corpus_lines)) AS distinct_words,
  count(*) FILTER (WHERE text IS NULL) AS null_lines,
  count(*) FILTER (WHERE text IS NOT NULL AND len(regexp_extract_all(text, '[^ \t\n\r\f]+')) = 0) AS blank_lines
FROM corpus_lines
