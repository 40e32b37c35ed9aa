-- Commits in students' repos under another login or none, and who wrote them.
WITH RECURSIVE signed AS (
    SELECT DISTINCT repo, seq, sha, author_login, author_email, len(parents) > 1 AS is_merge,
           'login:' || lower(nullif(author_login, '')) AS a, 'email:' || lower(nullif(author_email, '')) AS b
    FROM repo_commits
),
links AS (SELECT a, b FROM signed UNION SELECT b, a FROM signed),
reached(identifier, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT identifier, b FROM reached JOIN links ON a = other
),
people AS (SELECT identifier, min(other) AS person FROM reached GROUP BY identifier),
owners AS (
    SELECT s.assignment_id, s.login, s.repo, p.person
    FROM student_submissions s LEFT JOIN people p ON p.identifier = 'login:' || lower(s.login)
),
judged AS (
    SELECT s.assignment_id, s.login, c.seq, c.sha, c.author_login, c.author_email, p.person, o.least_login,
           CASE WHEN p.person = s.person THEN 'self'
                WHEN list_contains(x.excluded_emails, c.author_email) OR list_contains(x.instructors, c.author_login)
                  OR EXISTS (SELECT 1 FROM team_members t
                             WHERE t.org = x.org AND t.login = c.author_login AND regexp_full_match(t.team, '[A-Za-z]+')
                               AND lower(t.team) IN ('instructors', 'faculty', 'ninjas')) THEN 'staff'
                WHEN o.least_login IS NOT NULL THEN 'classmate' ELSE 'unknown' END AS written_by
    FROM owners s
    JOIN assignments x ON x.assignment_id = s.assignment_id
    JOIN signed c ON c.repo = s.repo
    LEFT JOIN people p ON p.identifier = coalesce(c.a, c.b)
    LEFT JOIN (SELECT assignment_id, person, min(login) AS least_login FROM owners GROUP BY ALL) o
           ON o.assignment_id = s.assignment_id AND o.person = p.person
    WHERE NOT c.is_merge AND c.author_login IS DISTINCT FROM s.login
      AND NOT EXISTS (SELECT 1 FROM repo_commits i WHERE i.repo = x.origin_repo AND i.sha = c.sha)
)
SELECT * EXCLUDE (least_login), CASE written_by WHEN 'classmate' THEN least_login END AS classmate FROM judged
