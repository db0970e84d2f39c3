WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
SELECT word, cnt FROM wc
