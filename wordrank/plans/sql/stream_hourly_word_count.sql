WITH tok AS (SELECT date_trunc('hour', timezone('UTC', written_at)) AS h, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT timezone('UTC', h) AS window_start, word, count(*) AS cnt FROM tok GROUP BY ALL
