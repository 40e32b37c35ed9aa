-- What a download would do for each repo.
WITH counted AS (
    SELECT assignment_id, login, count(w.sha) AS n_wanted,
           coalesce(list(path ORDER BY path) FILTER (w.sha <> coalesce(s.git_sha, '')), []) AS due_paths
    FROM download_repos
    LEFT JOIN wanted_files w USING (assignment_id, login)
    LEFT JOIN scan_download_folders s USING (assignment_id, login, path)
    GROUP BY assignment_id, login
)
SELECT assignment_id, login,
       CASE WHEN n_wanted = 0 THEN 'no files' WHEN due_paths = [] THEN 'no new files' ELSE 'updated' END AS status,
       n_wanted, due_paths
FROM counted
