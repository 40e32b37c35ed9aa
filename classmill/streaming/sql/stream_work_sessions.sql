-- Each author's runs of commits in a repo without a pause over 30 minutes.
WITH paused AS (
    SELECT *, epoch_us(authored_at) - lag(epoch_us(authored_at))
                  OVER (PARTITION BY repo, author_login ORDER BY authored_at, seq) > 1800000000 AS after_pause
    FROM (SELECT DISTINCT * FROM repo_commits WHERE author_login IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY repo, author_login ORDER BY authored_at, seq) AS run
    FROM paused
)
SELECT repo, author_login, min(authored_at) AS started_at, max(authored_at) AS ended_at, count(*) AS n_commits,
       len(list_distinct(flatten(list(coalesce(files, []))))) AS n_paths
FROM numbered
GROUP BY repo, author_login, run
