WITH w AS (
  SELECT file_id, unnest(string_split_regex(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), c AS (SELECT file_id, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY ALL)
SELECT file_id, word, cnt, cnt / sum(cnt) OVER (PARTITION BY file_id) AS share FROM c
QUALIFY rank() OVER (PARTITION BY file_id ORDER BY cnt DESC) <= 10
