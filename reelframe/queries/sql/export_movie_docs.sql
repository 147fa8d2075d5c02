WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY song_order NULLS LAST, song_id)
                  AS place
    FROM songs
), listed AS (
    SELECT *, (min(place) OVER (PARTITION BY movie_id, song_name))::INT AS song_position FROM placed
), texts AS (
    SELECT * FROM commentaries LEFT JOIN listed USING (movie_id, song_id)
    WHERE song_id IS NULL OR song_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, song_name, commentary_type, language
                               ORDER BY commentary_id) = 1
        AND bool_or(song_id IS NULL) OVER (PARTITION BY movie_id, commentary_type, language)
)
SELECT movie_id, commentary_type, language, song_name, song_position, movie_name, release_date,
       (SELECT count(*) FROM movie_cast l JOIN cast_members USING (cast_id)
        WHERE l.movie_id = m.movie_id)::INT AS cast_size,
       commentary_text
FROM texts JOIN movies m USING (movie_id)
WHERE release_date IS NOT NULL
