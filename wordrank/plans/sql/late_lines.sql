SELECT line_id, file_id, written_at, arrived_at, (epoch_us(arrived_at) - epoch_us(written_at)) / 1e6 AS delay_seconds
FROM corpus_lines WHERE epoch_us(arrived_at) - epoch_us(written_at) > 3600000000
