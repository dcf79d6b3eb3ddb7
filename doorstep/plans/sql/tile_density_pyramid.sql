SELECT z, x, y, count(*) AS address_count, count(*) FILTER (flagged) AS flagged_count,
    count(*) - count(offset_m) AS unchecked_count,
    avg(longitude) AS longitude, avg(latitude) AS latitude
FROM measured JOIN tiles USING (longitude, latitude) WHERE z <= 14 GROUP BY ALL
