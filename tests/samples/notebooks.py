"""Synthetic notebooks, some of them intentionally malformed."""

import json
from random import Random

HEADINGS = [
    "## Exercise one\nExplain the loop in your own words.",
    "## Exercise two\nExplain the loop in your own words.",
    "# exercise (OPTIONAL)\r\nDraw a 🐢 with at least three legs.",
    "### Exercise poll",
    "## 3. Quick Poll 2\nHow long did this take you?",
    "## Quick Poll\nWas the reading useful, and/or fun?",
    "## Notes for the instructors/staff\nAnything else?",
    "##Exercise without a space\nNo question unless flagged.",
    "#\n\nTitle on a later line\nmore",
    "Reading Journal feedback\nTell us.",
    "Intro\n## Exercise on the second line",
    "",
]
METADATA = [
    *[{}] * 4,
    *[{"allow_multi_cell": True}] * 3,
    {"is_question": True},
    {"is_question": True, "allow_multi_cell": True, "problem": 'Warm-up, "part" 1'},
    {"is_question": "true", "is_poll": 1, "problem": 7},
    {"is_question": False, "is_poll": False, "is_optional": False, "problem": ""},
    {"is_optional": True, "is_poll": None},
    {"is_poll": True, "problem": "42"},
    None,
    '{"is_question": true}',
]
ESSAY = "The loop visits every element once 🐢, keeps a running total, and returns it when the list is exhausted."
ANSWERS = [
    *[
        "",
        " \n\u3000",
        "yes",
        "YES",
        "yes\u00a0",
        "Yes  \t indeed",
        "yes indeed",
        'say "no",\r\nplease',
        "ΟΔΟΣ İ",
    ],
    *["<script>alert(1)</script> **bold**", "\x1c", "x" * 3000, *[ESSAY] * 8],
]
OUTPUTS = [
    *[{"output_type": "stream", "text": ["42\n"]}] * 4,
    *[
        {
            "output_type": "error",
            "ename": "NameError",
            "evalue": "name 'é' is not defined",
        }
    ]
    * 3,
    *[
        {"output_type": "error", "ename": 7, "evalue": ["a"]},
        {"output_type": "error", "ename": ""},
    ],
    *[
        {"output_type": "Error", "ename": "KeyError"},
        {"output_type": ["error"]},
        "error",
        None,
    ],
]
EXECUTION_COUNTS = [None, "3", True, 0, 3, 4.0, 1e300, 10**25]
MALFORMED_NOTEBOOKS = [
    *[
        b"",
        b"null",
        b"[]",
        b'{"worksheets": []}',
        b'{"cells": {}}',
        b'{"cells": "[]"}',
        b'{"cells": null}',
    ],
    *[
        b'{"cells": []}',
        b'{"cells": []} trailing',
        b'{"cells": []}{"cells": []}',
        b'{"cells": []}]',
        b"{'cells': []}",
    ],
    *[
        b'{"cells": [], "x": NaN}',
        b'{"cells": [], "x": "\xff"}',
        b'\xef\xbb\xbf{"cells": []}',
        b'{"cells": []}, 1',
    ],
    b'{"cells": 1, "cells": [null, 5, {"source": 5}, {"source": {"a": 1}}, {"source": "[\\"a\\"]", "outputs": null}]}',
]


def cell(text, cell_type="markdown", **fields):
    return {
        "cell_type": cell_type,
        "metadata": {},
        "source": text.splitlines(keepends=True),
        **fields,
    }


def notebook(*cells, ascii_only=False):
    top_level = {
        "metadata": {"kernel": None, "scale": 1.5, "tags": ["a", 2]},
        "nbformat": 4,
        "nbformat_minor": 2,
    }
    return json.dumps(
        {"cells": cells, **top_level}, ensure_ascii=ascii_only, indent=1
    ).encode()


def edited(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "é", "😀", "Z"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def _make_answer_cell(rng):
    text = rng.choice(ANSWERS)
    text = edited(rng, text, rng.randrange(9)) if text == ESSAY else text
    n_outputs = rng.randrange(3)
    execution_rng = Random(hash(rng.getstate()[1]))
    return rng.choice(
        [
            cell(text),
            cell(text, source=text),
            cell(
                text,
                "code",
                outputs=execution_rng.sample(OUTPUTS, n_outputs),
                execution_count=execution_rng.choice(EXECUTION_COUNTS),
            ),
            {"source": text},
        ]
    )


def notebook_family(rng):
    """Return a starter notebook and a function that generates random student versions of it."""
    questions = [
        cell(
            text, rng.choice(["markdown"] * 7 + ["raw"]), metadata=rng.choice(METADATA)
        )
        for text in rng.sample(HEADINGS, 7)
    ]
    starter = notebook(*questions, *[cell("", "code")] * rng.randrange(2))

    def make_student_notebook():
        cells = []
        for question in questions:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                cells.append(
                    cell(
                        edited(
                            rng,
                            "".join(question["source"]),
                            rng.choice([0, 0, 0, 0, 2, 9, 12, 14, 22]),
                        )
                    )
                )
                cells += [
                    _make_answer_cell(rng)
                    for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
                ]
        content = notebook(*cells, ascii_only=rng.random() < 0.5)
        return rng.choice(
            [
                *[content] * 9,
                starter,
                content[: len(content) // 2],
                *rng.sample(MALFORMED_NOTEBOOKS, 3),
            ]
        )

    return starter, make_student_notebook
