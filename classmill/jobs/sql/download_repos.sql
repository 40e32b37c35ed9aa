-- The repos that a download visits.
SELECT assignment_id, login, repo FROM student_submissions
UNION ALL
SELECT assignment_id, 'origin', origin_repo FROM starter_repos
