WITH slots AS (
    SELECT *, first(commentary_text) OVER (PARTITION BY movie_id, song_id, commentary_type, language
                                           ORDER BY commentary_id) AS kept_text
    FROM commentaries
)
SELECT min(commentary_id) AS commentary_id, movie_id, song_id, commentary_type, language,
       kept_text AS commentary_text, count(*) - 1 AS removed,
       count(*) FILTER (slots.commentary_text <> kept_text) AS removed_different
FROM slots
GROUP BY movie_id, song_id, commentary_type, language, kept_text
