WITH homes AS (
    SELECT movie_id, min(movie_id) OVER (PARTITION BY movie_name, release_date) AS home FROM movies
), kept_songs AS (
    SELECT home, min(song_id) AS song_id FROM songs JOIN homes USING (movie_id)
    GROUP BY home, song_name
)
SELECT movie_id, movie_name, release_date,
       coalesce((SELECT list(h.movie_id ORDER BY h.movie_id) FROM homes h
                 WHERE home = m.movie_id AND h.movie_id <> home), []) AS merged_ids,
       coalesce((SELECT list(song_id ORDER BY song_id) FROM kept_songs
                 WHERE home = m.movie_id), []) AS song_ids,
       (SELECT count(DISTINCT cast_id) FROM movie_cast JOIN homes USING (movie_id)
        WHERE home = m.movie_id) AS cast_links,
       (SELECT count(*) FROM commentaries JOIN homes USING (movie_id)
        WHERE home = m.movie_id) AS commentaries
FROM movies m
WHERE movie_id IN (SELECT home FROM homes)
