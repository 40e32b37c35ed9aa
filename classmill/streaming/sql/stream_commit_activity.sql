-- Students' commits per assignment and UTC hour.
SELECT s.assignment_id, date_trunc('hour', c.committed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_commits, count(*) FILTER (len(c.parents) > 1) AS n_merges, count(DISTINCT s.login) AS n_students
FROM student_submissions s
JOIN (SELECT DISTINCT * FROM repo_commits) c ON c.repo = s.repo AND c.author_login = s.login
GROUP BY ALL
