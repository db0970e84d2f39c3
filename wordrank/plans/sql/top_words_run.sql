WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines WHERE file_id IN (SELECT file_id FROM corpus_files WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '[^/]*$') LIKE '.%'))),
wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
SELECT cnt, word FROM wc QUALIFY rank() OVER (ORDER BY cnt DESC) <= 100 ORDER BY cnt DESC, word
