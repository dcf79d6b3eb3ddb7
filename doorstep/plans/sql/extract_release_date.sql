SELECT archive_id, stamp, release_date,
    CASE WHEN content IS NULL THEN 'no_content' WHEN stamp IS NULL THEN 'undated'
        WHEN release_date IS NULL THEN 'bad_date' ELSE 'dated' END AS status
FROM stamped
