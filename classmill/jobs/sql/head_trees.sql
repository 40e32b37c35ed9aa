-- The tree of each repo's newest commit.
SELECT DISTINCT e.repo, e.path, e.entry_type, e.sha, e.n_bytes
FROM tree_entries e JOIN repo_commits c ON c.repo = e.repo AND c.sha = e.commit_sha AND c.seq = 0
