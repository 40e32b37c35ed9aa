-- Each assignment's paths in natural order.
SELECT assignment_id, path, (row_number() OVER (PARTITION BY assignment_id ORDER BY sort_key, path))::INT AS path_no,
       count(*) AS n_copies
FROM stored_files JOIN natural_sort_keys USING (path)
GROUP BY assignment_id, path, sort_key
