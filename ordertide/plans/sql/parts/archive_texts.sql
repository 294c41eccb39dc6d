-- Archive lines in the order they were written.
texts AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS ingest_seq, file_name, line_no, line AS payload
    FROM archive_lines
)
