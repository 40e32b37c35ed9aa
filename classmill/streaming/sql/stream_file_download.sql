-- Whether each student's own file is in the store, was fetched or waits for its payload.
SELECT DISTINCT n.assignment_id, n.login, n.path, n.sha,
       CASE WHEN s.git_sha IS NOT NULL THEN 'current' WHEN b.sha IS NOT NULL THEN 'fetched'
            ELSE 'waiting' END AS status,
       coalesce(s.n_bytes, octet_length(from_base64(regexp_replace(b.content_b64, '\s', '', 'g')))) AS n_bytes
FROM novel_files n
LEFT JOIN scan_download_folders s
       ON s.assignment_id = n.assignment_id AND s.login = n.login AND s.path = n.path AND s.git_sha = n.sha
LEFT JOIN git_blobs b ON b.sha = n.sha
