-- Commits, students and finished students per hour around the deadline.
WITH timed AS (
    SELECT assignment_id, login, ceil((epoch_us(authored_at) - epoch_us(deadline)) / 3600e6)::BIGINT AS hour_offset
    FROM student_commits JOIN assignments USING (assignment_id)
    WHERE deadline IS NOT NULL
),
finishes AS (SELECT assignment_id, max(hour_offset) AS hour_offset FROM timed GROUP BY assignment_id, login),
hours AS (
    SELECT assignment_id, hour_offset, count(*) AS n_commits, count(DISTINCT login) AS n_students,
           (SELECT count(*) FROM finishes f
            WHERE f.assignment_id = t.assignment_id AND f.hour_offset <= t.hour_offset) AS n_finished
    FROM timed t
    GROUP BY assignment_id, hour_offset
)
SELECT hours.*, n_finished / class_size AS finished_share
FROM hours
JOIN (SELECT assignment_id, count(*) AS class_size FROM student_submissions GROUP BY ALL) USING (assignment_id)
