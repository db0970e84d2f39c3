WITH n AS (SELECT coalesce(len(regexp_extract_all(text, '[^ \t\n\r\f]+')), 0) AS n FROM corpus_lines)
SELECT CAST(CASE WHEN n = 0 THEN 0 ELSE pow(10, length(CAST(n AS VARCHAR)) - 1) END AS BIGINT) AS bucket,
  count(*) AS lines, sum(n) AS tokens FROM n GROUP BY ALL
