-- Students' files whose content the starter repo never held.
SELECT assignment_id, s.login, h.path, h.sha, h.n_bytes
FROM student_submissions s JOIN assignments a USING (assignment_id) JOIN head_trees h USING (repo)
WHERE h.entry_type = 'blob'
  AND NOT EXISTS (SELECT 1 FROM tree_entries o WHERE o.repo = a.origin_repo AND o.sha = h.sha)
