WITH g AS (WITH tok AS (SELECT f.lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines l LEFT JOIN corpus_files f USING (file_id))
SELECT lang, word, count(*) AS cnt FROM tok GROUP BY ALL)
SELECT lang, word, cnt FROM g QUALIFY rank() OVER (PARTITION BY lang ORDER BY cnt DESC) <= 100
