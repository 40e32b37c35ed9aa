-- The starter repo and the first ten students whose login has an `a`.
SELECT assignment_id,
       (row_number() OVER (PARTITION BY assignment_id ORDER BY login <> 'origin', login) - 1)::INT AS pick_no,
       login, repo, replace(origin_repo, '/', '-') || '/' || login AS folder
FROM download_repos JOIN assignments USING (assignment_id)
WHERE login = 'origin' OR contains(login, 'a')
QUALIFY pick_no <= 10
