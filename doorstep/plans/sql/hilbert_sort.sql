SELECT row_id, hilbert_key, row_number() OVER (ORDER BY hilbert_key, row_id) - 1 AS sort_index
FROM keyed
