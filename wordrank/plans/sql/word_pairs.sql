WITH tok AS (SELECT regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM corpus_lines),
occ AS (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM tok WHERE len(t) > 1),
pairs AS (SELECT first, second, count(*) AS cnt FROM occ GROUP BY ALL)
SELECT first, second, cnt,
  cnt::DOUBLE * (sum(cnt) OVER ())::DOUBLE
    / ((sum(cnt) OVER (PARTITION BY first))::DOUBLE * (sum(cnt) OVER (PARTITION BY second))::DOUBLE) AS lift
FROM pairs
