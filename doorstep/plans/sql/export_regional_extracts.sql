SELECT region_code, region_name, count(*) AS address_count,
    count(DISTINCT codice_istat) AS municipality_count,
    min(longitude) AS xmin, min(latitude) AS ymin, max(longitude) AS xmax, max(latitude) AS ymax
FROM addresses LEFT JOIN region_codes USING (region_code) WHERE mappable GROUP BY ALL
