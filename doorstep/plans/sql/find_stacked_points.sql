SELECT codice_istat, longitude, latitude, count(DISTINCT progressivo_accesso) AS entrance_count,
    count(*) AS address_count, count(DISTINCT progressivo_nazionale) AS street_count
FROM addresses WHERE located GROUP BY ALL HAVING entrance_count >= 5
