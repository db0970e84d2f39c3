WITH ranked_lines_f AS (
  SELECT line_id, run_id, line,
    CASE WHEN contains(line, chr(9)) THEN string_split(regexp_replace(line, '\t+$', ''), chr(9))
         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM ranked_lines),
ranked_lines_t AS (
  SELECT line_id, run_id, line, f, f[2] AS wf,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cf
  FROM ranked_lines_f),
ranked_lines_p AS (
  SELECT line_id, run_id, line,
    CASE WHEN len(f) >= 2 AND regexp_full_match(cf, '[+-]?[0-9]+') THEN TRY_CAST(cf AS BIGINT) END AS c0,
    len(f) >= 2 AS enough, wf
  FROM ranked_lines_t),
ranked_lines_q AS (
  SELECT line_id, run_id, line,
    CASE WHEN enough AND c0 IS NOT NULL THEN wf END AS word,
    CASE WHEN enough THEN c0 END AS cnt,
    CASE WHEN NOT enough THEN 'fields' WHEN c0 IS NULL THEN 'count' END AS error
  FROM ranked_lines_p),
g AS (SELECT l.run_id, l.part_file, l.line_no, q.cnt FROM ranked_lines l JOIN ranked_lines_q q USING (line_id) WHERE q.error IS NULL),
b AS (SELECT run_id, part_file, line_no, cnt, lag(cnt) OVER (PARTITION BY run_id, part_file ORDER BY line_no) AS prev FROM g),
fb AS (SELECT run_id, part_file, min(line_no) FILTER (WHERE cnt > prev) AS first_break FROM b GROUP BY ALL),
t AS (SELECT l.run_id, l.part_file, count(*) AS lines, count(q.error) AS bad_lines
  FROM ranked_lines l JOIN ranked_lines_q q USING (line_id) GROUP BY ALL)
SELECT t.run_id, t.part_file, t.lines, t.bad_lines, fb.first_break, fb.first_break IS NULL AS ordered
FROM t LEFT JOIN fb USING (run_id, part_file)
