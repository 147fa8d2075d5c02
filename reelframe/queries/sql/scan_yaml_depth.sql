SELECT depth, file_path,
       row_number() OVER (PARTITION BY depth ORDER BY string_split(file_path, '/')) AS load_order,
       octet_length(file_bytes) AS size_bytes
FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM movie_files)
WHERE suffix(file_path, '.yaml') AND len(string_split(file_path, '/')) - 1 IN (depth, depth + 1)
