-- Every student's copy of every starter notebook.
SELECT assignment_id, path, login,
       CASE WHEN s.content IS NULL THEN 'missing' WHEN s.content = o.content THEN 'unchanged' ELSE 'copy' END AS status,
       CASE WHEN s.content <> o.content THEN left(path, -6) || '/' || login || '.ipynb' END AS dst,
       CASE WHEN s.content <> o.content THEN octet_length(s.content) END AS n_bytes
FROM (SELECT assignment_id, path, content FROM stored_files WHERE login = 'origin' AND suffix(path, '.ipynb')) o
JOIN (SELECT DISTINCT assignment_id, login FROM stored_files WHERE login <> 'origin') USING (assignment_id)
LEFT JOIN stored_files s USING (assignment_id, login, path)
