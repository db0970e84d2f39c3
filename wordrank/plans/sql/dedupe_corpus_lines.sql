SELECT line_id, arg_min(file_id, arrived_at) AS file_id, arg_min(byte_offset, arrived_at) AS byte_offset,
  arg_min(text, arrived_at) AS text, arg_min(written_at, arrived_at) AS written_at, min(arrived_at) AS arrived_at
FROM corpus_lines GROUP BY line_id
