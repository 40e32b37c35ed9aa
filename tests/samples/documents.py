"""Synthetic listings, rosters, review exports and class lists, some of them intentionally malformed."""

import csv
import io
import json
import unicodedata
from datetime import timedelta, timezone

from tests.samples.repos import DEADLINE, LOGINS, random_time_near_deadline

PEOPLE = [
    ("José", "Núñez"),
    ("Jose", "Nunez"),
    ("Ada", "King"),
    ("Ada", "O'Neil & Co"),
    ("Li", "de la Cruz"),
    ("Σ", "ΟΔΟΣ"),
]
READMES = [
    *[
        None,
        "",
        "# About Me",
        "# About Me\r\nhi",
        "\u3000# About Me\nhi\n",
        "# Ada King\n##x",
        "# Hello\n\n```\n#code\n```",
    ],
    *["#\n\n#x\ntext", "##\u00a0x\r#y\u2028#z", "# ", "no title $1 \\", "###"],
]
FIXED_COLUMNS = [
    "surveyname",
    "eval_uname",
    "tsubmit",
    "part_fname",
    "part_lname",
    "part_uname",
    "part_id",
]
COMMENTS = [
    "great work",
    "rarely came",
    'said "fine",\r\nthen left',
    "<b>bold</b> & é",
    "N/A",
    " ",
    "3",
]
HEADINGS = [
    *["<b>Fall Term - 2024 | Day |\n CMPX1200-01 | Loops &amp; Lists</b>"] * 6,
    *[
        "&nbsp;Late Spring Term - 20251 &#124; | A-0B*~-0010x |",
        "Fall Term - 2024 | | AB-000 | Zero",
    ]
    * 2,
    *[
        "Summer Term - 2024 | Day | CMPX1200-01 | Sun",
        "Fall Term - 2024 | Day | CMPX1200-11 | Eleven",
        "Fall Term - 2024 | X-01 | Short",
    ],
]
PHOTO_TAGS = [
    '<img src="{}">',
    "<IMG alt='a > b' SRC='{}'/>",
    '<img data-src="no" src = "{}" src="later">',
    "<img src={}>",
]


def to_csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def listing(*nodes, **fields):
    return json.dumps(
        {"data": {"organization": {"repositories": {"nodes": nodes}}}, **fields}
    )


def _make_commit_edge(rng):
    def random_timestamp():
        local_time = random_time_near_deadline(rng).astimezone(
            timezone(timedelta(minutes=rng.choice([0, 330, -210, -30])))
        )
        return rng.choice(
            [
                *[local_time.isoformat().replace("+00:00", "Z")] * 12,
                None,
                "soon",
                "2024-02-30T00:00:00Z",
                "2024-11-05T00:00:00",
            ]
        )

    author = {
        "name": "A",
        "email": rng.choice(
            ["staff@x.example", "STAFF@x.example", "a@x.example", None]
        ),
        "date": random_timestamp(),
    }
    node = {
        "oid": "c0ffee",
        "authoredDate": random_timestamp(),
        "committedDate": random_timestamp(),
        "pushedDate": random_timestamp(),
        "author": author,
    }
    return rng.choice(
        [
            *[{"node": node}] * 12,
            {"node": node | {"author": None}},
            {"node": None},
            None,
        ]
    )


def _make_listing_pages(rng):
    def make_node(name, template=None):
        history = {
            "target": {
                "history": {
                    "edges": [_make_commit_edge(rng) for _ in range(rng.randrange(4))]
                }
            }
        }
        return {
            "name": name,
            "nameWithOwner": f"u/{name}",
            "readme": rng.choice([*[{"text": rng.choice(READMES)}] * 6, None]),
            "templateRepository": template and {"nameWithOwner": template},
            "ref": rng.choice([*[history] * 9, None, {"target": {}}]),
        }

    student_repos = [
        (f"intro{i}-{login}", f"u/intro{i}") for i in (0, 1, 2, 6) for login in LOGINS
    ]
    student_repos += [
        ("solo", "u/intro3"),
        ("hw-ann", "u/intro4"),
        ("hw-al", "u/intro4"),
        ("x1", "u/intro5"),
        ("y1", "u/intro5"),
    ]
    bodies = [listing(*(make_node(f"intro{i}") for i in range(6)), None), listing()]
    bodies += [
        listing(*(make_node(*repo) for repo in rng.choices(student_repos, k=40)))
        for _ in range(5)
    ]
    bodies += [
        listing(make_node("ghost"), errors=errors)
        for errors in ([{"message": "slow down"}], [], None)
    ]
    bodies += [
        None,
        "",
        "[]",
        '{"data": null}',
        listing(make_node("ghost"))[:-9],
        listing(make_node("ghost")) + "}",
    ]
    fetch_times = [DEADLINE, DEADLINE + timedelta(hours=1)]
    return [
        dict(listing_id=i, org="u", fetched_at=rng.choice(fetch_times), body=body)
        for i, body in enumerate(bodies)
    ]


def _make_roster(rng, header):
    def make_record():
        (first, last), login = rng.choice(PEOPLE), rng.choice(
            [*LOGINS, " ANA", "", "absent"]
        )
        full_name = rng.choice(
            [*[f"{first} {last}"] * 4, f" {first}\u00a0B.\n{last} ", first, " ", ""]
        )
        values = {
            "Full Name": full_name,
            "Nickname": rng.choice(["", "", "Addy", 'A "B", C']),
            "GitHub": login,
            "GitHub Login": login,
        }
        values |= {
            "Last": last,
            "First": first,
            "Preferred": rng.choice([first, "Pepe", ""]),
            "English": f"{first} ",
        }
        return [values.pop(name, "other") for name in header][
            : rng.choice([0, 2, *[9] * 9])
        ]

    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + to_csv_text(
        [header, *(make_record() for _ in range(12))], rng.choice(["\n", "\r\n"])
    )


def _make_course_files(rng):
    headers = [
        ["Full Name", "Nickname", "GitHub", "GitHub"],
        ["GitHub Login", "Last", "First"],
        ["GitHub Login", "Last", "First", "Preferred", "English"],
        ["GitHub Login", "Last", "English", "Full Name", "Nickname", "GitHub"],
        ["GitHub Login", "Last", "first"],
    ]
    files = [
        ("roster", _make_roster(rng, rng.sample(header, len(header))))
        for header in headers * 2
    ]
    files += [("roster", ""), ("roster", 'Full Name,Nickname,GitHub\nBo 6" Tall,,"cy"')]
    nicknames = [
        'JOSÉ  “Pepe"NÚÑEZ',
        unicodedata.normalize("NFD", 'José "Chepe" Núñez'),
        'Ada "Addy" King',
        'Ada "A" King ',
    ]
    nicknames += [
        'σ "Sig" οδος',
        'Li "a" "b" de la Cruz',
        "no quotes",
        '"Nick" Only',
        "",
    ]
    files += [
        ("nicknames", newline.join(rng.sample(nicknames, 7)))
        for newline in ("\n", "\r\n", "\n")
    ]
    sites_csv = "Name,HEROKU url,heroku url\r\n Ada , https://a.example/ ,x\r\n\n"
    sites_csv += 'Bo,\nshort\n"C, D",https://c.example/\n,u\u3000\n,u'
    files += [
        ("sites", text)
        for text in (
            sites_csv,
            "Heroku URL\nhttps://only.example/",
            "Name, Heroku URL\nA,u",
            "",
        )
    ]
    return [
        dict(
            file_id=file_id,
            org=rng.choice("uuuv"),
            kind=kind,
            file_name=f"{kind}.txt",
            saved_at=random_time_near_deadline(rng),
            content=text,
        )
        for file_id, (kind, text) in enumerate(files)
    ]


def _make_survey_csv(rng):
    def make_record(rater, evaluatee):
        ratings = (
            [
                rng.choice("12345"),
                rng.choice([*"12345" * 9, "+3", "6", "03", edge_case_rating]),
            ]
            if evaluatee
            else ["0", "0"]
        )
        comments = (
            ["", rng.choice(COMMENTS)] if evaluatee else [rng.choice(COMMENTS), ""]
        )
        name = rng.choice([*[names[rater]] * 9, ("", "")])
        return [
            rng.choice(["Mid <term>", "Final"]),
            evaluatee,
            "9:00",
            *name,
            rater,
            "1",
            *ratings,
            *comments,
        ]

    users = rng.sample(["ana", "Ana", "bo", "cy", "dé", "ed", "flo", "gus", "hal"], 9)
    edge_case_rating = rng.choice(["", "N/A", "4"])
    names = {user: rng.choice(PEOPLE[:-1]) for user in [*users, ""]}
    pairs = [
        (a, b)
        for team in (users[:3], users[3:5])
        for a in team
        for b in ["", *team]
        if rng.random() < 0.8
    ]
    pairs += [
        *zip(users[4:7], users[5:8]),
        (users[8], ""),
        ("", users[0]),
        *rng.choices(pairs, k=3),
    ]
    records = [make_record(*pair) for pair in pairs] + [
        [],
        ["end of report"],
        [*make_record("ana", "bo"), "extra"],
    ]
    header = [
        *FIXED_COLUMNS,
        "Works, hard.",
        "Works, hard.",
        'Your "view"?\n(private)',
        "part_id",
    ]
    return to_csv_text(
        [header, *rng.sample(records, len(records))], rng.choice(["\n", "\r\n"])
    )


def _make_survey_exports(rng):
    contents = [
        _make_survey_csv(rng).encode(encoding)
        for encoding in ("latin-1", "latin-1", "latin-1", "utf-8", "utf-8-sig")
    ]
    contents += [
        _make_survey_csv(rng).rstrip("\r\n").encode("latin-1"),
        b"",
        b"a,b\n1,2\n",
        to_csv_text([[*FIXED_COLUMNS, "Q"]]).encode(),
    ]
    contents += [
        to_csv_text(
            [FIXED_COLUMNS, ["No questions", "bo", "", "A", "B", "ana", "1"]]
        ).encode()
    ]
    export_times = [DEADLINE, DEADLINE + timedelta(days=90)]
    return [
        dict(
            survey_id=survey_id,
            org=rng.choice("uuv"),
            file_name=f"review {survey_id}.csv",
            exported_at=rng.choice(export_times),
            content=content,
        )
        for survey_id, content in enumerate(contents)
    ]


def render_class_list(
    heading, columns, rows, table_tag='<table id="pg0_V_ggClassList">'
):
    header = "".join(f'<TH class="a>b">{name}</TH>' for name in columns)
    body = "\n".join(
        "<tr>" + "".join(f"<td>{cell}</td >" for cell in row) + "</TR>" for row in rows
    )
    return (
        '<html><!-- <table id="pg0_V_ggClassList"></table> --><script>"<table id=pg0_V_ggClassList>"</script>'
        '<table data-id="pg0_V_ggClassList" id="PG0_V_GGCLASSLIST"><tr><th>Menu</th></tr><tr><td>Home</td></tr></table>'
        f'{table_tag}<thead><tr><td colspan="9">{heading}</td></tr><tr>{header}</tr></thead>'
        f"<tbody><!-- <tr><th>old</th></tr> -->{body}</tbody></table>"
        '<table id="footer"><tr><th>Footer</th></tr></table></html>'
    )


def _make_class_list(rng, photo_paths):
    def make_row():
        (first, last), img_tag = (
            rng.choice(PEOPLE),
            rng.choice(PHOTO_TAGS).format(
                rng.choice(photo_paths).replace("&", "&amp;")
            ),
        )
        name = (
            f"{last}, {first}".replace("&", "&amp;")
            .replace("é", "&eacute;")
            .replace("de la", "de_la")
        )
        student = rng.choice(
            [
                *[f"{img_tag}\n <b>{name}</b>&nbsp;M."] * 9,
                f"<img>{name}",
                name,
                f"{img_tag}{first}",
                f"{img_tag}1 < 2\n{name}",
            ]
        )
        status = rng.choice(
            [
                *["Registered"] * 5,
                "\n *Registered (web)",
                "Registered_2",
                "Waitlist",
                "<b>Registered</b>",
                "",
            ]
        )
        cells = {
            "Student": student,
            "Class": rng.choice(["FF", "SO", "JR", "SR", "TF", "XR", "ff", ""]),
            "Status": status,
        }
        return [cells.pop(column, "&nbsp;<!-- </td> -->") for column in columns][
            : rng.choice([2, *[9] * 9])
        ]

    columns = rng.sample(["Student", "Class", "Status", " ", "Class"], 5)
    table_tag = rng.choice(
        [
            '<table id="pg0_V_ggClassList">',
            "<TABLE border ID=pg0_V_ggClassList class='x'>",
        ]
    )
    return render_class_list(
        rng.choice(HEADINGS), columns, [make_row() for _ in range(9)], table_tag
    )


def _make_enrollment_tables(rng):
    photo_paths = [
        "./f/a.png",
        "./f/b&c.v2.JPG",
        "./f/d.png",
        "./f/plain",
        "nodot",
        "ends.",
    ]
    pages = [_make_class_list(rng, photo_paths) for _ in range(14)]
    pages += [
        "",
        "<p>Please sign in</p>",
        render_class_list(HEADINGS[0], ["Student", "Class"], []),
        pages[0].replace("<tbody>", "<tr><th>2</th></tr>"),
    ]
    pages += [
        render_class_list(HEADINGS[0], ["Student", "Class"], [["<img>King, Ada", "FF"]])
    ]
    photos = [b"\x89PNG dark", b"\x89PNG light", b""]
    deck_paths = [
        *(f"{first} {last}.png" for first, last in PEOPLE),
        ".hidden",
        "old/x.png",
    ]
    return {
        "enrollment_pages": [
            dict(
                page_id=page_id,
                org=rng.choice("uuuv"),
                saved_at=random_time_near_deadline(rng),
                html=html,
            )
            for page_id, html in enumerate(pages)
        ],
        "media_files": [
            dict(page_id=page_id, folder=folder, path=path, content=rng.choice(photos))
            for page_id in range(len(pages) + 1)
            for folder, paths in (("saved", photo_paths), ("deck", deck_paths))
            for path in paths
            if rng.random() < 0.7
        ],
    }


def make_document_tables(rng):
    return {
        "listing_pages": _make_listing_pages(rng),
        "course_files": _make_course_files(rng),
        "survey_exports": _make_survey_exports(rng),
        **_make_enrollment_tables(rng),
    }
