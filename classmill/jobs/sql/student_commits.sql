-- Each submission's own commits.
SELECT DISTINCT s.assignment_id, s.login, s.repo, c.seq, c.authored_at, c.committed_at, c.pushed_at
FROM student_submissions s JOIN repo_commits c ON c.repo = s.repo AND c.author_login = s.login
WHERE len(c.parents) <= 1
