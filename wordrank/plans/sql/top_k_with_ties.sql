WITH s AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM word_tallies WHERE word IS NOT NULL GROUP BY word)
SELECT word, cnt FROM s WHERE cnt >= coalesce((SELECT cnt FROM s ORDER BY cnt DESC LIMIT 1 OFFSET 99), 0)
