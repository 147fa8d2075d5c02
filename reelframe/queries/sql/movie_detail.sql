WITH numbered AS (
    SELECT *,
           (row_number() OVER (PARTITION BY movie_id ORDER BY commentary_id) - 1) // 100 + 1 AS page
    FROM commentaries
), pages AS (
    SELECT movie_id, page,
           list(struct_pack(commentary_id, song_id, commentary_type, language, commentary_text)
                ORDER BY commentary_id) AS texts
    FROM numbered
    GROUP BY ALL
)
SELECT movie_id, coalesce(page, 1) AS page,
       movie_name, release_date, director, producer, music_director, lyricist,
       (SELECT string_agg(cast_name, ', ' ORDER BY cast_name)
        FROM movie_cast l JOIN cast_members USING (cast_id)
        WHERE l.movie_id = m.movie_id) AS cast_list,
       coalesce((SELECT list(struct_pack(song_id, song_name, song_order)
                             ORDER BY song_order NULLS LAST, song_id)
                 FROM songs s WHERE s.movie_id = m.movie_id), []) AS songs,
       coalesce(texts, []) AS commentaries
FROM movies m LEFT JOIN pages USING (movie_id)
