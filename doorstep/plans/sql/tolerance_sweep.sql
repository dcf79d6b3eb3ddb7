SELECT metodo, tolerance_m, count(*) AS checked_count,
    count(*) FILTER (offset_m >= tolerance_m + 1e-6) AS flagged_count,
    count(DISTINCT codice_istat) FILTER (offset_m >= tolerance_m + 1e-6) AS municipality_count
FROM (SELECT *, unnest([0, 10, 25, 50, 110, 250, 500, 1000, 5000]) AS tolerance_m FROM measured)
WHERE offset_m IS NOT NULL GROUP BY ALL
