SELECT z, x, y, sum(greatest(old_count - new_count, 0))::BIGINT AS removed_count,
    sum(greatest(new_count - old_count, 0))::BIGINT AS added_count
FROM (
    SELECT longitude, latitude, count(row_id) AS old_count, count(line_id) AS new_count
    FROM reissued GROUP BY longitude, latitude, codice_istat, odonimo, civico, esponente
)
JOIN tiles USING (longitude, latitude)
WHERE old_count <> new_count AND z <= 14 GROUP BY ALL
