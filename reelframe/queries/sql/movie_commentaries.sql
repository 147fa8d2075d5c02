WITH questions AS (
    SELECT DISTINCT movie_id, coalesce(commentary_type, '') AS type_filter,
           coalesce(language, '') AS language_filter
    FROM lookup_requests
    WHERE route = 'movie_commentaries' AND movie_id IN (SELECT movie_id FROM movies)
)
SELECT type_filter, language_filter, commentary_id, movie_id, song_id,
       commentary_type, language, commentary_text
FROM questions JOIN commentaries USING (movie_id)
WHERE type_filter IN ('', commentary_type) AND language_filter IN ('', language)
