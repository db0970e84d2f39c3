WITH g AS (WITH tok AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT day, word, count(*) AS cnt FROM tok GROUP BY ALL)
SELECT day, word, cnt FROM g QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 20
