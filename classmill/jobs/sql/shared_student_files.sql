-- Own files that several students handed in.
SELECT assignment_id, sha, count(DISTINCT login) AS n_students, count(*) AS n_files, min(path) AS first_path,
       list_sort(list(DISTINCT login)) AS logins
FROM novel_files
WHERE n_bytes IS DISTINCT FROM 0
GROUP BY assignment_id, sha
HAVING n_students >= 2
