SELECT x, y, count(*) AS entrance_count, max(release_date) AS latest_release
FROM (
    SELECT * FROM lines WHERE progressivo_accesso IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY progressivo_accesso ORDER BY release_date DESC, line_id DESC
    ) = 1
)
JOIN tiles USING (longitude, latitude) WHERE z = 14 GROUP BY ALL
