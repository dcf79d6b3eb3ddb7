SELECT region_code, count(*) AS published_count,
    count(*) FILTER (out_of_bounds IS NULL) AS unchecked_count,
    count(*) FILTER (out_of_bounds) AS flagged_count,
    flagged_count / published_count AS flagged_share
FROM published GROUP BY region_code
