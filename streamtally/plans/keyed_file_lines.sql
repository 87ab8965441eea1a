-- Lines of files that landed in any watched directory after the watch began.
SELECT file_id, dir, file_name, line_no, value FROM (SELECT f.file_id, f.dir, f.file_name, l.line_no, l.value, CAST(floor((epoch_us(f.modified_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 2000000) AS BIGINT) AS batch_id FROM landed_files f JOIN feed_lines l ON l.file_id = f.file_id WHERE f.modified_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND NOT starts_with(f.file_name, '.') AND NOT starts_with(f.file_name, '_'))
