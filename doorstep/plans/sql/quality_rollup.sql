SELECT CASE WHEN grouping(region_code) = 1 THEN 'nation'
        WHEN grouping(province) = 1 THEN 'region' ELSE 'province' END AS area_level,
    region_code, province, count(*) AS address_count, count(longitude) AS located_count,
    count(*) FILTER (flagged) AS flagged_count, count(DISTINCT codice_istat) AS municipality_count
FROM (
    SELECT *, nullif(regexp_extract(codice_istat, '^(\d{3})\d{3}$', 1), '') AS province FROM measured
)
GROUP BY ROLLUP (region_code, province)
