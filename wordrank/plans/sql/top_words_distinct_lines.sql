WITH dl AS (SELECT line_id, any_value(text) AS text FROM corpus_lines GROUP BY line_id),
tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM dl),
wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
SELECT cnt, word FROM wc QUALIFY rank() OVER (ORDER BY cnt DESC) <= 100 ORDER BY cnt DESC, word
