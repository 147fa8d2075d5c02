SELECT request_id, m.*,
       coalesce((SELECT list(cast_name ORDER BY cast_name)
                 FROM movie_cast l JOIN cast_members USING (cast_id)
                 WHERE l.movie_id = m.movie_id), []) AS cast_names,
       coalesce((SELECT list(struct_pack(song_name, song_order)
                             ORDER BY song_order NULLS LAST, song_id)
                 FROM songs JOIN movies n USING (movie_id)
                 WHERE n.movie_name = m.movie_name), []) AS songs,
       (SELECT arg_min(commentary_text, commentary_id)
        FROM commentaries JOIN movies n USING (movie_id)
        WHERE n.movie_name = m.movie_name AND song_id IS NULL
          AND commentary_type = 'long' AND language = 'Hindi') AS commentary
FROM lookup_requests r JOIN movies m ON m.movie_name = r.movie_name
WHERE route = 'complete_movie'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY m.movie_id) = 1
