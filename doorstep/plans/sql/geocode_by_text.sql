SELECT line_id, ['none', 'street', 'number', 'entrance'][level] AS match_level,
    row_id, longitude, latitude
FROM (
    SELECT l.line_id, a.row_id, a.longitude, a.latitude,
        [
            upper(regexp_replace(coalesce(suffix, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
            FOR suffix IN [l.esponente, a.esponente]
        ] AS suffixes,
        CASE WHEN a.row_id IS NULL THEN 1
            WHEN l.house_number = a.house_number AND suffixes[1] = suffixes[2] THEN 4
            WHEN l.house_number = a.house_number THEN 3 ELSE 2 END AS level
    FROM lines l
    LEFT JOIN (SELECT * FROM measured WHERE NOT flagged) a USING (codice_istat, street_key)
)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY level DESC, row_id) = 1
