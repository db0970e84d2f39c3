WITH tok AS (SELECT f.source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines l JOIN corpus_files f USING (file_id)),
counts AS (SELECT source, word, count(*) AS cnt FROM tok GROUP BY ALL),
sizes AS (
  SELECT source, word, cnt, cnt::DOUBLE AS a, (sum(cnt) OVER (PARTITION BY word))::DOUBLE - cnt AS b,
    (sum(cnt) OVER (PARTITION BY source))::DOUBLE AS size, (sum(cnt) OVER ())::DOUBLE AS total
  FROM counts),
scored AS (
  SELECT source, word, cnt, b::BIGINT AS other_cnt,
    2 * (a * ln(a / (size * (a + b) / total))
      + CASE WHEN b > 0 THEN b * ln(b / ((total - size) * (a + b) / total)) ELSE 0 END) AS score
  FROM sizes WHERE a > size * (a + b) / total)
SELECT source, word, cnt, other_cnt, score FROM scored QUALIFY rank() OVER (PARTITION BY source ORDER BY score DESC) <= 100
