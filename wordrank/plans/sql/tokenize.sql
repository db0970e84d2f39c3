SELECT line_id, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM corpus_lines)
