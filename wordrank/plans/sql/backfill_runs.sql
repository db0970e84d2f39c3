WITH asked AS (
    SELECT run_id, job, coalesce(k, 100) AS k,
           regexp_extract(input_path, '^(.*/)?([^/]*)$', 1) AS folder,
           regexp_extract(input_path, '^(.*/)?([^/]*)$', 2) AS pattern
    FROM runs WHERE job IN ('count', 'top_words')
), named AS (
    SELECT file_id, regexp_extract(path, '^(.*/)?([^/]*)$', 1) AS folder, regexp_extract(path, '^(.*/)?([^/]*)$', 2) AS name
    FROM corpus_files
), taken AS (
    SELECT run_id, file_id FROM asked JOIN named USING (folder)
    WHERE NOT regexp_matches(name, '^[_.]')
      AND (pattern = '' OR regexp_full_match(name, replace(replace(regexp_escape(pattern), '\*', '.*'), '\?', '.'), 's'))
), per_file AS (
    SELECT file_id, word, count(*) AS cnt
    FROM (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
    GROUP BY file_id, word
), counted AS (
    SELECT run_id, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM taken JOIN per_file USING (file_id) GROUP BY run_id, word
)
SELECT run_id, word, cnt FROM counted JOIN asked USING (run_id)
QUALIFY job = 'count' OR (k >= 1 AND rank() OVER (PARTITION BY run_id ORDER BY cnt DESC) <= k)
