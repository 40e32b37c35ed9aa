"""Tables loaded as Python rows, and shared helpers for the brute-force reference implementations."""

import csv
import io
import json
import re
import sys
from collections import defaultdict
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from classmill.plain_sql import build_sql_query
from classmill.sources.tables import SCHEMAS

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

csv.field_size_limit(sys.maxsize)


class Row(dict):
    __getattr__ = dict.__getitem__

    def pick(self, columns):
        return tuple(self[column] for column in columns.split())


def group_rows(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row.pick(key_columns)].append(row)
    return groups


def add_row_numbers(rows, partition_by, order_by, output_column, start=1):
    return [
        Row(row, **{output_column: row_number})
        for partition in group_rows(rows, partition_by).values()
        for row_number, row in enumerate(
            sorted(partition, key=lambda row: row.pick(order_by)), start
        )
    ]


def strip(text):
    return text.strip(WHITESPACE)


def parse_csv_rows(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def edit_distance(a, b, limit):
    """Return the Levenshtein distance, or None if it exceeds the limit."""
    if a == b or abs(len(a) - len(b)) > limit:
        return 0 if a == b else None
    prev_row = dict(enumerate(range(limit + 1)))
    for i, char in enumerate(a, 1):
        row = {0: i}
        for j in range(max(1, i - limit), min(len(b), i + limit) + 1):
            row[j] = min(
                prev_row.get(j, limit) + 1,
                row.get(j - 1, limit) + 1,
                prev_row[j - 1] + (char != b[j - 1]),
            )
        if min(row.values()) > limit:
            return None
        prev_row = row
    return prev_row[len(b)] if prev_row[len(b)] <= limit else None


def components(nodes, edges):
    """Map each node to its connected component. Nodes in a component share the same set object."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([component_by_node[a], component_by_node[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


class Base:
    def __init__(self, data_dir):
        self.data_dir = Path(data_dir)

    def table(self, name):
        return [
            Row(row)
            for row in pq.read_table(self.data_dir / f"{name}.parquet").to_pylist()
        ]

    def sql(self, name):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.register(table, pq.read_table(self.data_dir / f"{table}.parquet"))
            return [
                Row(row)
                for row in conn.sql(build_sql_query(name)).to_arrow_table().to_pylist()
            ]

    @cached_property
    def assignments(self):
        return {row.assignment_id: row for row in self.table("assignments")}

    def files(self, kind):
        return [file for file in self.table("course_files") if file.kind == kind]

    def roster(self, file):
        header, *records = parse_csv_rows(
            file.content.removeprefix("\N{BYTE ORDER MARK}")
        ) or [[]]
        first_name_columns = [
            name for name in ("Preferred", "English", "First") if name in header
        ]
        records = [
            defaultdict(str, reversed(list(zip(header, record + [""] * len(header)))))
            for record in records
        ]
        if {"Full Name", "Nickname", "GitHub"} <= set(header):
            entries = [
                (record, re.findall(f"[^{WHITESPACE}]+", record["Full Name"]))
                for record in records
            ]
            return [
                (
                    record["GitHub"],
                    (
                        f"{record['Nickname'] or words[0]} {words[-1]}"
                        if words[1:]
                        else words[0]
                    ),
                )
                for record, words in entries
                if words
            ]
        if {"GitHub Login", "Last"} <= set(header) and first_name_columns:
            entries = [
                (record["GitHub Login"], record[first_name_columns[0]], record["Last"])
                for record in records
            ]
            return [
                (login, f"{first} {last}")
                for login, first, last in entries
                if first and last
            ]
        return None

    @cached_property
    def names(self):
        return {
            (file.org, login): Row(
                org=file.org, login=login, display_name=name, file_id=file.file_id
            )
            for file in sorted(
                self.files("roster"), key=lambda file: file.pick("saved_at file_id")
            )
            for login, name in self.roster(file) or []
            if login
        }

    @property
    def roster_names(self):
        return list(self.names.values())

    def name_of(self, assignment_id, login):
        return (
            get_nested(
                self.names,
                (get_nested(self.assignments, assignment_id, "org"), login),
                "display_name",
            )
            or login
        )

    @property
    def roster_reconciliation(self):
        def normalize_login(login):
            return strip(login).lower()

        for (assignment_id,), submissions in group_rows(
            self.sql("student_submissions"), "assignment_id"
        ).items():
            assignment, repos, names = (
                self.assignments[assignment_id],
                defaultdict(list),
                defaultdict(list),
            )
            for row in submissions:
                repos[normalize_login(row.login)].append(row.repo)
            for row in group_rows(self.roster_names, "org")[assignment.org,]:
                names[normalize_login(row.login)].append(row.display_name)
            dropped_logins = {
                normalize_login(login)
                for login in assignment.dropped or []
                if login is not None
            }
            for login in {*repos, *names}:
                repo = min(repos[login], default=None)
                name = min(names[login], default=None)
                status = (
                    "submitted"
                    if repo and name
                    else "no_repo" if name else "not_on_roster"
                )
                status = "dropped" if login in dropped_logins else status
                yield Row(
                    assignment_id=assignment_id,
                    login_key=login,
                    status=status,
                    repo=repo,
                    display_name=name,
                )

    def url_column(self, file):
        header = strip(file.content.split("\n")[0]).lower().split(",")
        return header.index("heroku url") if "heroku url" in header else None

    @property
    def site_capture_worklist(self):
        for file in self.files("sites"):
            url_idx = self.url_column(file)
            for line_no, line in enumerate(file.content.split("\n")[1:], 2):
                fields = strip(line).split(",")
                if url_idx is not None and url_idx < len(fields) and fields[url_idx]:
                    site = Row(
                        file_id=file.file_id,
                        line_no=line_no,
                        site_name=fields[0],
                        url=fields[url_idx],
                    )
                    yield Row(
                        site,
                        device="MacBook Pro",
                        image_file=f"{fields[0]}.png",
                        width=1280,
                        height=800,
                    )
                    yield Row(
                        site,
                        device="iPhone 8",
                        image_file=f"{fields[0]}-iphone-8.png",
                        width=None,
                        height=None,
                    )
