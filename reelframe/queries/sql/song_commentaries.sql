WITH questions AS (
    SELECT DISTINCT song_id, coalesce(commentary_type, '') AS type_filter,
           coalesce(language, '') AS language_filter
    FROM lookup_requests
    WHERE route = 'song_commentaries' AND song_id IN (SELECT song_id FROM songs)
)
SELECT type_filter, language_filter, commentary_id, movie_id, song_id,
       commentary_type, language, commentary_text
FROM questions JOIN commentaries USING (song_id)
WHERE type_filter IN ('', commentary_type) AND language_filter IN ('', language)
