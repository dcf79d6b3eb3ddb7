WITH names AS (SELECT codice_istat, street_key, count(*) AS uses FROM addresses GROUP BY ALL)
SELECT codice_istat, name_a, name_b, count_a, count_b
FROM (
    SELECT codice_istat, a.street_key AS name_a, b.street_key AS name_b,
        a.uses AS count_a, b.uses AS count_b,
        (length(name_a) >= length(name_b))::INT AS skip_a,
        (length(name_b) >= length(name_a))::INT AS skip_b
    FROM names a JOIN names b USING (codice_istat)
    WHERE name_a < name_b AND abs(length(name_a) - length(name_b)) <= 1
)
WHERE list_bool_or([
    name_a[:i] = name_b[:i] AND name_a[i + 1 + skip_a:] = name_b[i + 1 + skip_b:]
    FOR i IN range(length(name_a) + 1)
])
