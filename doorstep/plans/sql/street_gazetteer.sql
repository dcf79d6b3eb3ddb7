SELECT codice_istat, progressivo_nazionale,
    first(street_key ORDER BY uses DESC, street_key) AS street_name,
    count(*) AS address_count, count(x) AS confirmed_count, avg(x) AS longitude, avg(y) AS latitude,
    min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM (
    SELECT codice_istat, progressivo_nazionale, street_key,
        count(street_key) OVER (PARTITION BY codice_istat, progressivo_nazionale, street_key) AS uses,
        CASE WHEN NOT flagged THEN longitude END AS x, CASE WHEN NOT flagged THEN latitude END AS y
    FROM measured WHERE codice_istat IS NOT NULL AND progressivo_nazionale IS NOT NULL
)
GROUP BY ALL
