-- The newest commit that had arrived by the deadline.
WITH arrivals AS (SELECT DISTINCT repo, seq, sha, coalesce(pushed_at, committed_at) AS arrived_at FROM repo_commits),
chosen AS (
    SELECT assignment_id, s.login, s.repo, c.sha, c.seq, c.arrived_at
    FROM student_submissions s
    JOIN assignments a USING (assignment_id)
    LEFT JOIN arrivals c ON c.repo = s.repo AND c.arrived_at <= coalesce(a.deadline, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY assignment_id, s.login ORDER BY c.seq) = 1
)
SELECT assignment_id, login, sha, seq, arrived_at,
       (SELECT count(*) FROM arrivals n WHERE n.repo = c.repo AND (c.seq IS NULL OR n.seq < c.seq)) AS n_newer
FROM chosen c
