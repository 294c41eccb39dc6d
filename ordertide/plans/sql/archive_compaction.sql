SELECT date_trunc('hour', try_strptime(
           regexp_extract(file_name, '^orders_(\d{8}_\d{6})_.+\.jsonl$', 1), '%Y%m%d_%H%M%S'
       )) AS archive_hour,
       count(DISTINCT file_name) AS source_files, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       sum(strlen(line))::BIGINT AS byte_count
FROM archive_lines GROUP BY ALL
