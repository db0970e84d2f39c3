WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT word, count(DISTINCT file_id) AS files, count(*) AS cnt FROM tok GROUP BY word
