WITH deleted AS (
    SELECT song_id FROM change_requests SEMI JOIN songs USING (song_id)
    WHERE request_type = 'delete_song'
)
SELECT 'songs' AS table_name, song_id AS row_id, movie_id, song_id
FROM songs ANTI JOIN deleted USING (song_id)
UNION ALL
SELECT 'commentaries', commentary_id, movie_id, song_id
FROM commentaries ANTI JOIN deleted USING (song_id)
