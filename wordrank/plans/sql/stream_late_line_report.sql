WITH arrivals AS (
    SELECT arrived_at, max(written_at) AS latest FROM corpus_lines GROUP BY arrived_at
), met AS (
    SELECT arrived_at, max(latest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS mark
    FROM arrivals
), judged AS (
    SELECT date_trunc('hour', written_at) AS window_start,
           coalesce(date_trunc('hour', written_at) + INTERVAL 1 HOUR <= mark, false) AS late
    FROM corpus_lines JOIN met USING (arrived_at)
)
SELECT window_start, count(*) FILTER (NOT late) AS kept_rows, count(*) FILTER (late) AS late_rows
FROM judged GROUP BY window_start
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max(written_at) - INTERVAL 2 HOUR FROM corpus_lines)
