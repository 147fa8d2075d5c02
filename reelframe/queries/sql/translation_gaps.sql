WITH texts AS (
    SELECT * FROM commentaries
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, song_id, commentary_type, language
                               ORDER BY commentary_id) = 1
), wanted AS (
    SELECT *, unnest(['Arabic', 'Bengali', 'English', 'French', 'German', 'Gujarati', 'Korean',
                      'Mandarin', 'Marathi', 'Punjabi', 'Russian', 'Tamil', 'Telugu']) AS target
    FROM texts WHERE language = 'Hindi'
)
SELECT o.commentary_id AS original_id, o.movie_id, o.song_id, o.commentary_type,
       coalesce(list(target ORDER BY target) FILTER (t.commentary_id IS NULL), []) AS missing,
       coalesce(list(target ORDER BY target) FILTER (t.commentary_text = o.commentary_text), [])
           AS untranslated
FROM wanted o
LEFT JOIN texts t ON t.movie_id = o.movie_id AND t.song_id IS NOT DISTINCT FROM o.song_id
                 AND t.commentary_type = o.commentary_type AND t.language = target
GROUP BY ALL
