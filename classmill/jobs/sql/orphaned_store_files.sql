-- Stored files that a download no longer wants.
SELECT assignment_id, login, s.path,
       CASE WHEN r.repo IS NULL THEN 'not_a_student'
            WHEN r.repo NOT IN (SELECT repo FROM head_trees) THEN 'no_tree'
            WHEN (r.repo, s.path) IN (SELECT repo, path FROM head_trees WHERE entry_type = 'blob') THEN 'starter'
            ELSE 'deleted' END AS reason,
       octet_length(content) AS n_bytes
FROM stored_files s
JOIN starter_repos USING (assignment_id)
LEFT JOIN download_repos r USING (assignment_id, login)
ANTI JOIN wanted_files USING (assignment_id, login, path)
