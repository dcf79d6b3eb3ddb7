SELECT region_code, landed_at::DATE::TIMESTAMP AS window_start, count(*) AS delivered_count,
    count(DISTINCT line_id) AS line_count, count(DISTINCT line_id) FILTER (located) AS located_count,
    count(DISTINCT line_id) FILTER (landed_at >= release_date + INTERVAL 7 DAY) AS late_count
FROM lines JOIN (SELECT line_id FROM address_reissues) USING (line_id) GROUP BY ALL
