-- Student files that equal the starter file at their path.
SELECT assignment_id, s.login, path, octet_length(content) AS n_bytes, md5(content) AS md5
FROM stored_files s JOIN stored_files o USING (assignment_id, path, content)
WHERE s.login <> 'origin' AND o.login = 'origin'
