SELECT *
FROM commentaries
ANTI JOIN (SELECT commentary_id FROM change_requests WHERE request_type = 'delete_commentary')
    USING (commentary_id)
