WITH g AS (WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT file_id, word, count(*) AS cnt FROM tok GROUP BY ALL)
SELECT file_id, word, cnt FROM g QUALIFY rank() OVER (PARTITION BY file_id ORDER BY cnt DESC) <= 10
