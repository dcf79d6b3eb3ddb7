SELECT *, median(distance_m) OVER (PARTITION BY codice_istat, progressivo_nazionale) AS median_m
FROM (
    SELECT row_id, codice_istat, progressivo_nazionale,
        111000 * sqrt(
            (longitude - median(longitude) OVER street) ** 2
                + (latitude - median(latitude) OVER street) ** 2
        ) AS distance_m
    FROM addresses WHERE mappable AND codice_istat IS NOT NULL AND progressivo_nazionale IS NOT NULL
    WINDOW street AS (PARTITION BY codice_istat, progressivo_nazionale)
    QUALIFY count(*) OVER street >= 5
)
QUALIFY distance_m >= greatest(500, 5 * median_m) + 1e-6
