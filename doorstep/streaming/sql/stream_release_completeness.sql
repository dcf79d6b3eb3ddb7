SELECT dataset_id, count(arrived_at) FILTER (listed) AS region_count,
    CASE WHEN region_count = (SELECT count(*) FROM region_codes)
        THEN max(arrived_at) FILTER (listed) END AS complete_at,
    bool_or(region_code = 'ITA' AND arrived_at IS NOT NULL) AS national_arrived,
    sum(failures)::BIGINT AS failed_count
FROM (
    SELECT dataset_id, region_code, region_code IN (SELECT region_code FROM region_codes) AS listed,
        min(fetched_at) FILTER (content IS NOT NULL) AS arrived_at,
        count(*) - count(content) AS failures
    FROM address_archives GROUP BY dataset_id, region_code
)
GROUP BY dataset_id
