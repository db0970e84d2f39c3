WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
, r AS (SELECT cnt, row_number() OVER (ORDER BY cnt DESC) AS rn FROM wc),
ks AS (SELECT k FROM (VALUES (1), (10), (100), (1000), (10000)) v(k)),
t AS (SELECT k, coalesce((SELECT cnt FROM r WHERE rn = k), 0) AS threshold FROM ks)
SELECT CAST(k AS INTEGER) AS k, threshold, (SELECT count(*) FROM wc WHERE cnt >= threshold) AS rows FROM t
