"""Synthetic assignments, repos, commits, trees, blobs and stored files."""

import base64
import hashlib
from collections import defaultdict
from datetime import UTC, datetime, timedelta

DEADLINE = datetime(2024, 11, 3, 5, 30, tzinfo=UTC)
LOGINS = [
    "ana",
    "Ana",
    "al-b",
    "zoë",
    "bea",
    "😀a",
    "ﬀa",
    "_under",
    "cy",
    "dan",
    "prof",
    "helper",
    "origin",
]
PATHS = [
    *[
        "day2.py",
        "day10.py",
        "Day10.py",
        "run007",
        "run7",
        "1a",
        f"n{'9' * 44}.txt",
        f"n1{'0' * 44}.txt",
        "d.x",
        "d0",
    ],
    *[
        "pkg/__init__.py",
        ".envrc",
        "a b/[x], 100%.md",
        "é.tar.gz",
        "Makefile",
        "..dots",
        "v1.2/notes",
        "ends.",
    ],
    *[
        "plot.PNG",
        "plot.png",
        "a.csv.md",
        "a~b",
        "a.JPEG",
        "a.JEPG",
        ".gitignore",
        "sub/.gitignore",
        "FETCH_HEAD",
    ],
]
CONTENTS = [
    b"",
    b"",
    b"starter",
    b"older starter",
    b"copied",
    b"also copied",
    b"\x00\xff",
    b"long " * 100,
]
OFFSETS = [
    0,
    0,
    0.000001,
    -0.5,
    1,
    1800,
    1800.000001,
    3600,
    -1800,
    -3600,
    -3599,
    -200_000,
    90_000,
    -7.5e8,
]
ASSIGNMENTS = [
    ("u/hw", "fork", DEADLINE),
    ("u/hw", "fork", None),
    ("u/lab", "prefix", DEADLINE),
    ("u/lab-2", "prefix", DEADLINE + timedelta(minutes=20)),
    ("v/hw", "fork", DEADLINE + timedelta(days=100)),
    ("u/gone", "fork", DEADLINE),
    ("u/lab", "unheard of", DEADLINE),
    *((f"u/intro{i}", "template", DEADLINE if i else None) for i in range(7)),
]
ZONES = [
    "America/New_York",
    "Asia/Kolkata",
    None,
    "Campus time",
    "+05:00",
    "PST",
    "Europe/Berlin",
]


def git_hash(content):
    return hashlib.sha1(b"blob %d\0%s" % (len(content), content)).hexdigest()


def random_time_near_deadline(rng):
    return DEADLINE + timedelta(seconds=rng.choice(OFFSETS))


def _add_repo(rng, tables, repo, fork_of=None):
    owner, name = repo.split("/")
    owner_name = rng.choice([None, "", f"{owner.title()} Example"])
    tables["repos"].append(
        dict(
            repo=repo,
            name=name,
            owner_login=owner,
            owner_name=owner_name,
            fork_of=fork_of,
            created_at=DEADLINE,
        )
    )


def _add_history(rng, tables, repo, login, trees, complete=False):
    """Add commits, attaching `trees` to the latest ones. Unless `complete`, the head or its tree may be missing."""
    shas = [f"{repo}@{seq}" for seq in range(rng.randrange(len(trees), 9))] + [
        "shared root"
    ]
    for seq, sha in [*enumerate(shas), (len(shas) + 3, shas[-1])][
        not complete and rng.random() < 0.1 :
    ]:
        older_shas = [*shas[seq + 1 :], "outside"]
        tables["repo_commits"].append(
            dict(
                repo=repo,
                seq=seq,
                sha=sha,
                author_login=rng.choice([*[login] * 7, login.upper(), "", None]),
                author_email=rng.choice(
                    [f"{login}@x.example", f"{login[:1]}@X.example", "", None] * 9
                    + ["staff@x.example"]
                ),
                authored_at=random_time_near_deadline(rng),
                committed_at=random_time_near_deadline(rng),
                pushed_at=rng.choice(
                    [
                        None,
                        random_time_near_deadline(rng),
                        random_time_near_deadline(rng),
                    ]
                ),
                parents=rng.choice(
                    [*[older_shas[:1]] * 5, [], older_shas[::-1][:3], older_shas[:2]]
                ),
                files=rng.choice([None, *[rng.choices([*trees[0], *PATHS], k=6)] * 5]),
            )
        )
    for sha, tree in zip(shas, trees if complete or rng.random() < 0.9 else []):
        entries = [
            (path, "blob", git_hash(content), rng.choice([len(content)] * 9 + [None]))
            for path, content in tree.items()
        ]
        for entry in [
            *entries,
            ("pkg", "tree", "folder", None),
            ("vendor", "commit", "submodule", None),
        ]:
            tables["tree_entries"].append(
                dict(
                    zip(
                        ["repo", "commit_sha", "path", "entry_type", "sha", "n_bytes"],
                        (repo, sha, *entry),
                    )
                )
            )
        for content in (content for content in tree.values() if rng.random() < 0.7):
            tables["git_blobs"].append(
                dict(
                    sha=git_hash(content),
                    content_b64=base64.encodebytes(content).decode(),
                )
            )


def _add_copies(rng, tables, origin, mode, notebook_factory):
    """Add a starter repo's history and its student copies. Return simulated files from a prior download, by login."""
    notebooks = {
        path: notebook_factory(rng)
        for path in ("unit 1.ipynb", "sub/é.ipynb.ipynb", "upper.IPYNB")
    }
    starter = {path: pair[0] for path, pair in notebooks.items()} | dict.fromkeys(
        rng.sample(PATHS, 5), b"starter"
    )
    old_starter = dict.fromkeys(starter, b"older starter")
    _add_history(
        rng,
        tables,
        origin,
        "prof",
        [starter, old_starter, old_starter | {"empty": rng.choice([b"", b"-"])}],
        complete=True,
    )
    files_by_login = {
        "origin": starter
        | rng.choice([{}, {}, {"unit 1.ipynb": notebooks["unit 1.ipynb"][1]()}])
    }
    files_by_login["origin"]["unanswered.ipynb"] = starter["unit 1.ipynb"]
    for login in [*LOGINS, "ana"] if mode == "fork" else [*LOGINS, ""]:
        repo = (
            f"{login}/copy{len(tables['repos'])}"
            if mode == "fork"
            else f"{origin}-{login}"
        )
        student_files = {
            path: rng.choice([*CONTENTS, *[rng.randbytes(4)] * 9])
            for path in rng.sample([*PATHS, *starter], 5)
        }
        tree = (
            starter
            | {rng.choice(list(starter)): b"older starter"}
            | student_files
            | {
                path: make_student_notebook()
                for path, (_, make_student_notebook) in notebooks.items()
            }
        )
        _add_repo(rng, tables, repo, origin if mode == "fork" else None)
        _add_history(
            rng,
            tables,
            repo,
            login,
            [
                rng.choice(
                    [*[tree] * 4, starter, {rng.choice(PATHS): rng.randbytes(4)}]
                ),
                student_files,
            ],
        )
        stored_files = tree | {
            "unit 1.ipynb": notebooks["unit 1.ipynb"][1](),
            "mine.ipynb": starter["unit 1.ipynb"],
        }
        files_by_login.setdefault(
            login or "nobody",
            {
                path: content
                for path, content in stored_files.items()
                if rng.random() < 0.85
            },
        )
    return files_by_login


def make_repo_tables(rng, notebook_factory):
    tables = defaultdict(list)
    downloads_by_origin = {}
    for assignment_id, (origin, mode, deadline) in enumerate(ASSIGNMENTS, -1):
        tables["assignments"].append(
            dict(
                assignment_id=assignment_id,
                org=origin[0],
                origin_repo=origin,
                mode=mode,
                deadline=deadline,
                time_zone=ZONES[assignment_id % len(ZONES)],
                instructors=rng.choice([None, [], ["cy", None]]),
                dropped=rng.choice([None, ["dan", " BEA ", "never seen"]]),
                excluded_emails=rng.choice(
                    [None, ["staff@x.example"], [None, "staff@x.example"]]
                ),
            )
        )
        if mode in ("fork", "prefix") and origin not in downloads_by_origin:
            downloads_by_origin[origin] = _add_copies(
                rng, tables, origin, mode, notebook_factory
            )
            if origin != "u/gone":
                _add_repo(rng, tables, origin)
        for login, files in downloads_by_origin.get(origin, {}).items():
            key = dict(
                assignment_id=assignment_id if mode != "unheard of" else 999,
                login=login,
            )
            tables["stored_files"] += [
                dict(
                    key,
                    path=path,
                    content=content,
                    saved_at=random_time_near_deadline(rng),
                )
                for path, content in files.items()
            ]

    fork_parents = {
        "ring/a": "ring/b",
        "ring/b": "ring/c",
        "ring/c": "ring/a",
        "ring/tail": "ring/a",
        "self/x": "self/x",
    }
    for root in ("u/hw", "u/gone"):
        chain = [root, *(f"hop{hop}/{root[2:]}" for hop in range(9))]
        fork_parents.update(zip(chain[1:], chain))
    for repo, parent in fork_parents.items():
        _add_repo(rng, tables, repo, parent)
    team_members = [
        ("u", "Instructors", "prof"),
        ("u", "NINJAS", "helper"),
        ("u", "Instructors 2", "bea"),
        ("v", "faculty", "ana"),
    ]
    tables["team_members"] = [
        dict(zip(["org", "team", "login"], row)) for row in team_members
    ]
    for name in ("repos", "repo_commits", "tree_entries", "team_members"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 4)
    return dict(tables)
