SELECT code AS codice_istat,
    (SELECT count(*) FROM address_rows t WHERE t.codice_istat = code) AS address_count,
    (SELECT count(*) FROM lookup t WHERE t.codice_istat = code) AS lookup_count,
    (SELECT count(*) FROM boundary_shapes t WHERE t.codice_istat = code) AS boundary_count,
    (SELECT count(*) FROM envelopes t WHERE t.codice_istat = code) AS shape_count,
    (SELECT count(*) > 1 FROM lookup t WHERE t.codice_istat = code)
        OR (SELECT count(*) > 1 FROM boundary_shapes t WHERE t.codice_istat = code) AS multiplies,
    (
        SELECT bool_or(
            lower(l.nome_comune)
                = lower(regexp_replace(b.nome_comune, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        )
        FROM lookup l JOIN boundary_shapes b USING (codice_istat) WHERE l.codice_istat = code
    ) AS names_agree
FROM (
    SELECT codice_istat AS code FROM address_rows
    UNION SELECT codice_istat FROM lookup
    UNION SELECT codice_istat FROM boundary_shapes
)
WHERE code IS NOT NULL
