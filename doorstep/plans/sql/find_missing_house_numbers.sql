SELECT codice_istat, progressivo_nazionale, ['even', 'odd'][house_number % 2 + 1] AS side,
    lag(house_number) OVER (
        PARTITION BY codice_istat, progressivo_nazionale, side ORDER BY house_number
    ) + 2 AS first_missing,
    house_number - 2 AS last_missing, (last_missing - first_missing) // 2 + 1 AS missing_count
FROM addresses
WHERE house_number > 0 AND codice_istat IS NOT NULL AND progressivo_nazionale IS NOT NULL
QUALIFY first_missing <= last_missing
