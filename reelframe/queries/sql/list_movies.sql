SELECT movie_id, movie_name, release_date, director, producer, music_director, lyricist,
       (SELECT string_agg(cast_name, ', ' ORDER BY cast_name)
        FROM movie_cast l JOIN cast_members USING (cast_id)
        WHERE l.movie_id = m.movie_id) AS cast_list,
       row_number() OVER (ORDER BY movie_name, movie_id) AS position,
       (position - 1) // 20 + 1 AS page
FROM movies m
