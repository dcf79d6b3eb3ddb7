WITH anchors AS (
    SELECT codice_istat, progressivo_nazionale, house_number % 2 AS side, house_number,
        avg(longitude) AS x, avg(latitude) AS y
    FROM measured WHERE NOT flagged AND house_number IS NOT NULL GROUP BY ALL
)
SELECT row_id,
    CASE WHEN share = 0 THEN 'same_number' WHEN share > 0 THEN 'between' ELSE 'none' END AS basis,
    low.x + share * (high.x - low.x) AS longitude, low.y + share * (high.y - low.y) AS latitude
FROM (
    SELECT row_id,
        arg_max(a, a.house_number) FILTER (a.house_number <= r.house_number) AS low,
        arg_min(a, a.house_number) FILTER (a.house_number >= r.house_number) AS high,
        (r.house_number - low['house_number'])
            / (high['house_number'] - low['house_number'] + (low = high)::INT) AS share
    FROM (SELECT *, house_number % 2 AS side FROM addresses WHERE NOT located) r
    LEFT JOIN anchors a USING (codice_istat, progressivo_nazionale, side)
    GROUP BY row_id, r.house_number
)
