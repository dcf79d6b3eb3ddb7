SELECT *,
    max(release_date) OVER (
        PARTITION BY dataset_id ORDER BY probed_at, probe_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_date
FROM (
    SELECT DISTINCT dataset_id,
        try_strptime(
            regexp_extract_all(tail_bytes[-65536:]::VARCHAR, 'INDIR_\w+_(\d{8})\.csv', 1)[-1],
            '%Y%m%d'
        )::DATE AS release_date,
        probe_id, probed_at
    FROM release_probes
)
WHERE release_date IS NOT NULL
QUALIFY previous_date IS NULL OR release_date > previous_date
