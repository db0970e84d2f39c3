WITH d AS (WITH tok AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT day, word, count(*) AS cnt FROM tok GROUP BY ALL)
SELECT d.word, d.day, d.cnt, coalesce(p.cnt, 0) AS prev_cnt, d.cnt - coalesce(p.cnt, 0) AS change
FROM d LEFT JOIN d p ON p.word = d.word AND p.day = d.day - 1
