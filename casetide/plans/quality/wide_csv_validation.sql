-- The rejected CSV lines.
-- steps: csv_lines
SELECT file_id, release_date, line_no, reason FROM lines WHERE reason IS NOT NULL
