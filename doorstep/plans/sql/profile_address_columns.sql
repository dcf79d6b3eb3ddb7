SELECT region_code, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x{85}\pZ]*')) AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (
    SELECT region_code, unnest(field_names) AS field_name, unnest(field_values) AS value
    FROM addresses
)
GROUP BY ALL
