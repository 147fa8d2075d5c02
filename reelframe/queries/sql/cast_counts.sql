SELECT cast_id, cast_name,
       (SELECT count(*) FROM movie_cast l WHERE l.cast_id = a.cast_id) AS movie_count,
       row_number() OVER (ORDER BY cast_name, cast_id) AS position,
       (position - 1) // 50 + 1 AS page
FROM cast_members a
