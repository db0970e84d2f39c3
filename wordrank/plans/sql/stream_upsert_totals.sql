WITH t AS (SELECT DISTINCT * FROM word_tallies)
, d AS (SELECT word, sum(cnt) AS delta, max(tallied_at) AS last FROM t WHERE word IS NOT NULL GROUP BY word)
SELECT coalesce(o.word, d.word) AS word, CAST(coalesce(o.cnt, 0) + coalesce(d.delta, 0) AS BIGINT) AS cnt,
  coalesce(d.last, o.updated_at) AS updated_at
FROM word_totals o FULL JOIN d ON o.word = d.word
