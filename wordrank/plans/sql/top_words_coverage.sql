WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
, n AS (SELECT sum(cnt) AS n FROM wc)
SELECT word, cnt, cnt / n.n AS share,
  sum(cnt) OVER (ORDER BY cnt DESC, word ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / n.n AS cum_share
FROM wc, n QUALIFY rank() OVER (ORDER BY cnt DESC) <= 100 ORDER BY cnt DESC, word
