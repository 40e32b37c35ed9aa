-- For every known path, its runs of text and digits, with the numbers padded to a common width.
WITH paths AS (SELECT path FROM stored_files UNION SELECT unnest(files) FROM repo_commits)
SELECT path,
       [if(regexp_matches(run, '^[0-9]'), lpad(run, longest, '0'), run)
        FOR run IN regexp_extract_all('/' || path, '[0-9]+|[^0-9]+')] AS sort_key
FROM (SELECT path, (max(length(path)) OVER ())::INT AS longest FROM paths)
