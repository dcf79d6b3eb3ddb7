SELECT DISTINCT z, x, y, address_count
FROM (
    SELECT row_id, z, x, y, count(*) OVER (PARTITION BY z, x, y) AS address_count
    FROM addresses JOIN tiles USING (longitude, latitude) WHERE z <= 18
)
WHERE address_count <= 500 OR z = 18
QUALIFY z = min(z) OVER (PARTITION BY row_id)
