-- The contents on at least one in 500 file entries.
SELECT sha, count(*) AS n_entries
FROM tree_entries
WHERE entry_type = 'blob'
GROUP BY sha
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
