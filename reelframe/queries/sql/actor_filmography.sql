WITH films AS (
    SELECT DISTINCT movie_name, release_date, director
    FROM movies JOIN movie_cast USING (movie_id) JOIN cast_members USING (cast_id)
    WHERE contains(lower(cast_name), 'tel dralmuk')
)
SELECT row_number() OVER (ORDER BY release_date DESC NULLS FIRST, movie_name, director NULLS LAST)
           AS position, *
FROM films
