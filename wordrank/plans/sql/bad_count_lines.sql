WITH freq_lines_f AS (
  SELECT line_id, run_id, line,
    CASE WHEN contains(line, chr(9)) THEN string_split(regexp_replace(line, '\t+$', ''), chr(9))
         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM freq_lines),
freq_lines_t AS (
  SELECT line_id, run_id, line, f, f[1] AS wf,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cf
  FROM freq_lines_f),
freq_lines_p AS (
  SELECT line_id, run_id, line,
    CASE WHEN len(f) >= 2 AND regexp_full_match(cf, '[+-]?[0-9]+') THEN TRY_CAST(cf AS BIGINT) END AS c0,
    len(f) >= 2 AS enough, wf
  FROM freq_lines_t),
freq_lines_q AS (
  SELECT line_id, run_id, line,
    CASE WHEN enough AND c0 IS NOT NULL THEN wf END AS word,
    CASE WHEN enough THEN c0 END AS cnt,
    CASE WHEN NOT enough THEN 'fields' WHEN c0 IS NULL THEN 'count' END AS error
  FROM freq_lines_p),
ranked_lines_f AS (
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
  FROM ranked_lines_p)
SELECT 'freq' AS source, line_id, run_id, line, error AS reason FROM freq_lines_q WHERE error IS NOT NULL
UNION ALL
SELECT 'ranked' AS source, line_id, run_id, line, error AS reason FROM ranked_lines_q WHERE error IS NOT NULL
