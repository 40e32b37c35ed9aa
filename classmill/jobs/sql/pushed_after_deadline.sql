-- Submissions with commits dated by the deadline but pushed after it.
WITH flagged AS (
    SELECT *, authored_at <= deadline AND pushed_at > deadline AS suspect
    FROM student_commits JOIN assignments USING (assignment_id)
)
SELECT assignment_id, login, count(*) FILTER (suspect) AS n_suspect, max(pushed_at) FILTER (suspect) AS last_push,
       max(epoch_us(pushed_at) - epoch_us(deadline)) FILTER (suspect) // 1000000 AS seconds_over,
       NOT bool_or(authored_at > deadline) AS looks_on_time
FROM flagged
GROUP BY assignment_id, login
HAVING n_suspect > 0
