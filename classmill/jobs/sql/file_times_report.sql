-- When the students of fork assignments changed each file.
WITH touched AS (
    SELECT a.assignment_id, a.origin_repo, r.repo, r.owner_login AS login, c.seq, c.committed_at,
           unnest(c.files) AS path
    FROM assignments a
    JOIN repos r ON a.mode = 'fork' AND r.fork_of = a.origin_repo
    JOIN repo_commits c ON c.repo = r.repo AND c.author_login = r.owner_login AND len(c.parents) <= 1
    WHERE NOT list_contains(coalesce(a.instructors, []) || coalesce(a.dropped, []), r.owner_login)
      AND (a.org, r.owner_login) NOT IN (SELECT org, login FROM team_members WHERE team = 'Instructors')
)
SELECT assignment_id, repo, login, path,
       (dense_rank() OVER (PARTITION BY assignment_id ORDER BY sort_key, path))::INT AS column_no,
       arg_min(committed_at, seq) AS mod_time, arg_max(committed_at, seq) AS first_time
FROM touched t JOIN natural_sort_keys USING (path)
WHERE NOT regexp_matches(path, '\.(bak|csv|exe|jff|jpg|jpeg|JPG|JEPG|png|pyc|svg)|~|^\.gitignore|^FETCH_HEAD')
  AND NOT EXISTS (
      SELECT 1 FROM head_trees s JOIN head_trees o ON o.path = s.path AND o.sha = s.sha
      WHERE s.repo = t.repo AND o.repo = t.origin_repo AND s.path = t.path)
GROUP BY assignment_id, repo, login, path, sort_key
