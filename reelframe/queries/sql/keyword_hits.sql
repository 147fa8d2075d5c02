SELECT movie_name, CASE WHEN c.song_id IS NULL THEN 'Movie' ELSE song_name END AS subject,
       commentary_type, language, commentary_text
FROM commentaries c JOIN movies USING (movie_id) LEFT JOIN songs USING (song_id)
WHERE contains(lower(commentary_text), 'झोरवेली')
