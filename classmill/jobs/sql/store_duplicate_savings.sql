-- Stored bytes, distinct bytes and unchanged starter bytes per assignment.
SELECT assignment_id, count(*) AS n_files, sum(octet_length(content))::BIGINT AS total_bytes,
       count(DISTINCT content) AS n_contents,
       list_sum([octet_length(each) FOR each IN list(DISTINCT content)])::BIGINT AS distinct_bytes,
       coalesce(sum(i.n_bytes), 0)::BIGINT AS starter_bytes
FROM stored_files LEFT JOIN identical_starter_files i USING (assignment_id, login, path)
GROUP BY assignment_id
