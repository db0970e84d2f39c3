WITH t AS (SELECT DISTINCT * FROM word_tallies)
, ap AS (SELECT run_id, word, sum(cnt) AS d FROM t WHERE word IS NOT NULL AND run_id IN (SELECT run_id FROM runs) GROUP BY ALL),
st AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS s FROM runs WHERE run_id IN (SELECT run_id FROM t)),
dl AS (SELECT st.s, ap.word, ap.d FROM ap JOIN st USING (run_id)),
words AS (SELECT word FROM word_totals UNION SELECT word FROM dl),
grid AS (SELECT st.s, st.run_id, w.word FROM st CROSS JOIN words w),
vals AS (SELECT g.run_id, g.word, any_value(b.cnt) AS base, sum(dl.d) AS moved, count(dl.d) AS ups
  FROM grid g LEFT JOIN word_totals b ON b.word = g.word LEFT JOIN dl ON dl.word = g.word AND dl.s <= g.s
  GROUP BY g.run_id, g.word)
SELECT run_id, word, CAST(coalesce(base, 0) + coalesce(moved, 0) AS BIGINT) AS cnt FROM vals
WHERE base IS NOT NULL OR ups > 0
QUALIFY rank() OVER (PARTITION BY run_id ORDER BY coalesce(base, 0) + coalesce(moved, 0) DESC) <= 10
