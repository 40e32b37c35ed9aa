-- The store after a download.
WITH available AS (
    SELECT DISTINCT w.*, octet_length(from_base64(regexp_replace(content_b64, '\s', '', 'g'))) AS n_bytes
    FROM wanted_files w JOIN git_blobs USING (sha)
)
SELECT assignment_id, login, path,
       CASE WHEN s.git_sha IS NULL THEN 'added' WHEN s.git_sha <> w.sha THEN 'updated' ELSE 'kept' END AS action,
       coalesce(w.n_bytes, s.n_bytes) AS n_bytes, coalesce(w.sha, s.git_sha) AS sha
FROM scan_download_folders s FULL JOIN available w USING (assignment_id, login, path)
