-- The files that are due when images are skipped and single-file repos are flattened.
WITH placed AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY assignment_id, login) = 1
                   THEN login || regexp_extract(ltrim(split_part(path, '/', -1), '.'), '\.[^.]*$')
                   ELSE login || '/' || path END AS dst
    FROM wanted_files
    WHERE NOT regexp_matches(path, '\.(gif|jpg|jpeg|png)$', 'i')
)
SELECT w.assignment_id, w.login, w.path, w.dst, w.sha, if(s.git_sha IS NULL, 'new', 'changed') AS reason
FROM placed w
LEFT JOIN scan_download_folders s ON s.assignment_id = w.assignment_id AND s.login || '/' || s.path = w.dst
WHERE s.git_sha IS DISTINCT FROM w.sha
