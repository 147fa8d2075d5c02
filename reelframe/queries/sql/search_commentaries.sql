SELECT commentary_id, movie_name, coalesce(song_name, 'Movie') AS subject,
       commentary_type, language, commentary_text,
       row_number() OVER (ORDER BY movie_name, commentary_id) AS position
FROM commentaries JOIN movies USING (movie_id) LEFT JOIN songs USING (song_id)
WHERE commentary_type = 'long' AND language = 'English'
  AND contains(lower(commentary_text), 'zorvel')
QUALIFY position <= 20
