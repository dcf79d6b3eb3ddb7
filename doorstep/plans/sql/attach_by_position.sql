SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index, hilbert_key FROM keyed
