from collections import Counter, defaultdict

from tests.brute_force.common import Base, Row, components, group_rows


def compute_generations(commits):
    """Compute commit generation numbers by fixed-point iteration and flag commits on the first-parent mainline."""
    for (repo,), rows in group_rows(commits, "repo").items():
        by_sha = {row.sha: row for row in sorted(rows, key=lambda row: -row.seq)}
        generations, prev_generations = dict.fromkeys(by_sha, 1), None
        while generations != prev_generations:
            prev_generations = dict(generations)
            for sha, commit in by_sha.items():
                generations[sha] = 1 + max(
                    (generations.get(parent, 0) for parent in commit.parents), default=0
                )
        mainline, sha = set(), next((row.sha for row in rows if row.seq == 0), None)
        while sha in by_sha:
            mainline.add(sha)
            sha = next(iter(by_sha[sha].parents), None)
        yield from (
            Row(
                repo=repo,
                sha=sha,
                generation=generations[sha],
                on_mainline=sha in mainline,
            )
            for sha in by_sha
        )


class Histories(Base):
    @property
    def commit_generations(self):
        return compute_generations(self.table("repo_commits"))

    @property
    def fork_lineage(self):
        parents = {row.repo: row.fork_of for row in self.table("repos")}
        assignments_by_origin = group_rows(
            self.assignments.values(), "mode origin_repo"
        )
        for repo in parents:
            root, depth = repo, 0
            while parents.get(root) is not None and depth <= len(parents):
                root, depth = parents[root], depth + 1
            if depth > len(parents):
                root = depth = None
            assignment_id = min(
                (row.assignment_id for row in assignments_by_origin["fork", root]),
                default=None,
            )
            yield Row(
                repo=repo,
                root_repo=root,
                depth=depth,
                assignment_id=assignment_id,
                overlooked=assignment_id is not None and depth > 1,
            )

    @property
    def author_identities(self):
        commit_identifiers = [
            (
                row.sha,
                [
                    f"{kind}:{row[f'author_{kind}'].lower()}"
                    for kind in ("login", "email")
                    if row[f"author_{kind}"]
                ],
            )
            for row in self.table("repo_commits")
        ]
        component_by_id = components(
            {author_id for _, ids in commit_identifiers for author_id in ids},
            [ids for _, ids in commit_identifiers if ids[1:]],
        )
        person_by_id = {
            author_id: min(group) for author_id, group in component_by_id.items()
        }
        shas_by_person = defaultdict(set)
        for sha, ids in commit_identifiers:
            for author_id in ids:
                shas_by_person[person_by_id[author_id]].add(sha)
        for author_id, group in component_by_id.items():
            yield Row(
                identifier=author_id,
                person=person_by_id[author_id],
                n_identifiers=len(group),
                n_commits=len(shas_by_person[person_by_id[author_id]]),
            )

    @property
    def copy_rings(self):
        shared_files = self.sql("shared_student_files")
        groups = [
            [(self.assignments[row.assignment_id].org, login) for login in row.logins]
            for row in shared_files
        ]
        counts = Counter(student for group in groups for student in group)
        rings = components(
            counts, [(group[0], student) for group in groups for student in group]
        )
        for (org, login), ring in rings.items():
            yield Row(
                org=org,
                login=login,
                ring=min(ring)[1],
                ring_size=len(ring),
                n_shared=counts[org, login],
            )
