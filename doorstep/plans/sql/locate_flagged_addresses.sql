SELECT row_id, codice_istat, found_istat, coalesce(found_count, 0) AS found_count
FROM measured LEFT JOIN covering USING (longitude, latitude)
WHERE located AND flagged IS NOT false
