SELECT file_path, octet_length(file_bytes) AS size_bytes,
       row_number() OVER (ORDER BY file_path) AS load_order
FROM movie_files
WHERE suffix(file_path, '.yaml') AND NOT contains(file_path, '/')
