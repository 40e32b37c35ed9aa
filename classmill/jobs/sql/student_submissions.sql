-- Each assignment's student repos.
WITH copies AS (
    SELECT a.assignment_id, a.org, r.repo, r.owner_login,
           CASE a.mode WHEN 'fork' THEN r.owner_login ELSE substr(r.repo, length(a.origin_repo) + 2) END AS login,
           CASE a.mode WHEN 'fork' THEN nullif(r.owner_name, '') END AS profile_name
    FROM starter_repos a
    JOIN repos r ON (a.mode = 'fork' AND r.fork_of = a.origin_repo)
                 OR (a.mode = 'prefix' AND starts_with(r.repo, a.origin_repo || '-'))
)
SELECT assignment_id, login, repo, coalesce(profile_name, login) AS display_name
FROM copies c
WHERE login NOT IN ('', 'origin')
  AND NOT EXISTS (
      SELECT 1 FROM team_members t
      WHERE t.org = c.org AND t.login IN (c.login, c.owner_login)
        AND regexp_full_match(t.team, '[A-Za-z]+') AND lower(t.team) IN ('instructors', 'faculty', 'ninjas'))
QUALIFY row_number() OVER (PARTITION BY assignment_id, login ORDER BY repo) = 1
