SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM word_tallies WHERE word IS NOT NULL GROUP BY word
