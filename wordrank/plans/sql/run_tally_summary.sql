WITH t AS (SELECT DISTINCT * FROM word_tallies)
SELECT t.run_id, r.job, r.status, count(*) AS tallies, count(DISTINCT t.word) AS words,
  count(*) FILTER (WHERE t.word IS NULL) AS null_words, CAST(sum(t.cnt) AS BIGINT) AS net_cnt
FROM t LEFT JOIN runs r USING (run_id) GROUP BY t.run_id, r.job, r.status
