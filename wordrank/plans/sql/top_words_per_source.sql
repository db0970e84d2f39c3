WITH g AS (WITH tok AS (SELECT f.source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines l JOIN corpus_files f USING (file_id))
SELECT source, word, count(*) AS cnt FROM tok GROUP BY ALL)
SELECT source, word, cnt FROM g QUALIFY rank() OVER (PARTITION BY source ORDER BY cnt DESC) <= 100
