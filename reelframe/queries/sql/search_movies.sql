SELECT movie_id, movie_name, release_date, director, producer, music_director, lyricist,
       (SELECT string_agg(cast_name, ', ' ORDER BY cast_name)
        FROM movie_cast l JOIN cast_members USING (cast_id)
        WHERE l.movie_id = m.movie_id) AS cast_list,
       row_number() OVER (ORDER BY movie_name, movie_id) AS position
FROM movies m
WHERE contains(lower(movie_name), 'vor') OR contains(lower(director), 'vor')
   OR movie_id IN (SELECT movie_id FROM movie_cast JOIN cast_members USING (cast_id)
                   WHERE contains(lower(cast_name), 'vor'))
QUALIFY position <= 20
