-- Untouched older versions of revised starter files.
SELECT assignment_id, s.login, h.path, h.sha AS held_sha, o.sha AS current_sha, min(c.seq) AS commits_behind
FROM student_submissions s
JOIN assignments a USING (assignment_id)
JOIN head_trees h ON h.repo = s.repo AND h.entry_type = 'blob'
JOIN head_trees o ON o.repo = a.origin_repo AND o.path = h.path AND o.sha <> h.sha
JOIN tree_entries e ON e.repo = a.origin_repo AND e.path = h.path AND e.sha = h.sha
JOIN repo_commits c ON c.repo = e.repo AND c.sha = e.commit_sha
GROUP BY ALL
