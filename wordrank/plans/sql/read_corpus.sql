SELECT line_id, file_id, text FROM corpus_lines WHERE file_id IN (SELECT file_id FROM corpus_files WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '[^/]*$') LIKE '.%'))
