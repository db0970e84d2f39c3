WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', arrived_at) AS DATE)), max(CAST(timezone('UTC', arrived_at) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM corpus_lines),
tok AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS d, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
first AS (SELECT word, min(d) AS d FROM tok GROUP BY word),
nw AS (SELECT d, count(*) AS n FROM first GROUP BY d),
tk AS (SELECT d, count(*) AS n FROM tok GROUP BY d)
SELECT day, coalesce(nw.n, 0) AS new_words,
  CAST(sum(coalesce(nw.n, 0)) OVER (ORDER BY day) AS BIGINT) AS distinct_words,
  CAST(sum(coalesce(tk.n, 0)) OVER (ORDER BY day) AS BIGINT) AS tokens
FROM days LEFT JOIN nw ON nw.d = day LEFT JOIN tk ON tk.d = day
