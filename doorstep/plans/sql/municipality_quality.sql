SELECT codice_istat, nome_comune, count(*) AS address_count, count(longitude) AS located_count,
    count(offset_m) AS checked_count, count(*) FILTER (flagged) AS flagged_count,
    located_count / address_count AS located_share,
    flagged_count / nullif(checked_count, 0) AS flagged_share,
    max(offset_m) FILTER (flagged) AS max_flagged_m
FROM measured LEFT JOIN smallest_names USING (codice_istat) GROUP BY codice_istat, nome_comune
