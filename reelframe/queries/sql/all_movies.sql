SELECT movie_id, movie_name, release_date, director,
       (SELECT string_agg(cast_name, ', ' ORDER BY cast_name)
        FROM movie_cast l JOIN cast_members USING (cast_id)
        WHERE l.movie_id = m.movie_id) AS cast_list
FROM movies m
