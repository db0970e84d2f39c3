WITH tok AS (SELECT line_id, arrived_at, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT word, min(arrived_at) AS first_arrived_at, arg_min(line_id, (arrived_at, line_id)) AS first_line_id FROM tok GROUP BY word
