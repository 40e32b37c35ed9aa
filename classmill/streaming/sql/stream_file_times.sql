-- First and last change of each file by the owner of a fork.
WITH touched AS (
    SELECT c.repo, c.seq, c.committed_at, unnest(c.files) AS path
    FROM repo_commits c JOIN repos r ON r.repo = c.repo AND r.owner_login = c.author_login
    WHERE r.fork_of IS NOT NULL AND len(c.parents) <= 1
)
SELECT repo, path, min(committed_at) AS first_time, max(committed_at) AS mod_time, count(DISTINCT seq) AS n_commits
FROM touched
GROUP BY repo, path
