WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', arrived_at) AS DATE)), max(CAST(timezone('UTC', arrived_at) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM corpus_lines),
tok AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS d, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
daily AS (SELECT d, word, count(*) AS c FROM tok GROUP BY ALL),
cum AS (SELECT days.day, daily.word, CAST(sum(c) AS BIGINT) AS cnt FROM days JOIN daily ON daily.d <= days.day GROUP BY ALL)
SELECT day, word, cnt FROM cum QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
