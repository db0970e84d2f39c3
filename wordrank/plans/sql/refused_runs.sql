WITH p AS (SELECT run_id, input_path, output_path,
  regexp_replace(CASE WHEN regexp_matches(regexp_extract(input_path, '[^/]*$'), '[*?]') THEN regexp_replace(input_path, '[^/]*$', '') ELSE input_path END, '/+$', '') AS src,
  regexp_replace(output_path, '/+$', '') AS dst FROM runs)
SELECT run_id, input_path, output_path FROM p WHERE src = dst OR starts_with(src, dst || '/')
