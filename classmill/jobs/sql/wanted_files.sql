-- The files that a download wants: the students' own, and the current starter files.
SELECT assignment_id, login, path, sha FROM novel_files
UNION ALL
SELECT a.assignment_id, 'origin', h.path, h.sha
FROM starter_repos a JOIN head_trees h ON h.repo = a.origin_repo AND h.entry_type = 'blob'
