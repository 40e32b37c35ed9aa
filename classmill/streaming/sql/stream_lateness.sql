-- The lateness of every fork and prefix submission.
WITH counted AS (
    SELECT assignment_id, s.login, count(DISTINCT c.seq) AS n_commits,
           count(DISTINCT c.seq) FILTER (c.authored_at > a.deadline) AS n_late
    FROM student_submissions s
    JOIN assignments a USING (assignment_id)
    LEFT JOIN repo_commits c ON c.repo = s.repo AND list_contains(a.excluded_emails, c.author_email) IS NOT TRUE
    GROUP BY assignment_id, s.login
)
SELECT assignment_id, login,
       CASE WHEN n_commits = 0 THEN 'No commits' WHEN n_late = n_commits THEN 'Late'
            WHEN n_late > 0 THEN 'Some late commits' ELSE 'On time' END AS status,
       n_commits, n_late
FROM counted
