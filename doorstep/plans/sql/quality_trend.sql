SELECT *, lag(release_date) OVER in_time AS previous_date,
    located_count - lag(located_count, 1, 0) OVER in_time AS located_change,
    flagged_count - lag(flagged_count, 1, 0) OVER in_time AS flagged_change
FROM (
    SELECT codice_istat, release_date, count(*) AS address_count, count(longitude) AS located_count,
        count(*) FILTER (flagged) AS flagged_count
    FROM measured_records WHERE codice_istat IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY codice_istat ORDER BY release_date NULLS FIRST)
QUALIFY release_date IS NOT NULL
