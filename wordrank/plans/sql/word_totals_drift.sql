WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
SELECT coalesce(t.word, wc.word) AS word, coalesce(t.cnt, 0) AS total_cnt, coalesce(wc.cnt, 0) AS corpus_cnt,
  coalesce(wc.cnt, 0) - coalesce(t.cnt, 0) AS diff
FROM word_totals t FULL JOIN wc ON t.word = wc.word WHERE coalesce(t.cnt, 0) <> coalesce(wc.cnt, 0)
