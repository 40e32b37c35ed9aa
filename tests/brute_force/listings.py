import os.path
import re
import zoneinfo
from datetime import datetime, timedelta
from functools import cached_property

from tests.brute_force.common import (
    WHITESPACE,
    Base,
    Row,
    get_nested,
    group_rows,
    add_row_numbers,
    parse_strict_json,
    strip,
)


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else None


def tidy_headings(text):
    lines = re.sub(f"(?m)^(#+)[{WHITESPACE}]*", r"\1 ", text).split("\n")
    has_h1 = any(line.startswith("# ") for line in lines)
    lines = [
        line.replace(" ", "#  ", 1) if has_h1 and line.startswith("#") else line
        for line in lines
    ]
    return Row(markdown="\n".join(lines), demoted=has_h1)


class Listings(Base):
    def listing_problem(self, page):
        try:
            body = parse_strict_json(page.body or "")
        except ValueError:
            return "unreadable"
        if isinstance(body, dict) and "errors" in body:
            return "errors"
        return (
            None
            if isinstance(
                get_nested(body, "data", "organization", "repositories", "nodes"), list
            )
            else "no_nodes"
        )

    @cached_property
    def repo_catalog(self):
        snapshots = [
            Row(page, repo=node["nameWithOwner"], node=node)
            for page in sorted(
                self.table("listing_pages"),
                key=lambda page: page.pick("fetched_at listing_id"),
            )
            if not self.listing_problem(page)
            for node in parse_strict_json(page.body)["data"]["organization"][
                "repositories"
            ]["nodes"]
            if node
        ]
        return [
            Row(
                latest,
                name=latest.node["name"],
                template_of=get_nested(
                    latest.node, "templateRepository", "nameWithOwner"
                ),
                readme=get_nested(latest.node, "readme", "text"),
                edges=(
                    edges := get_nested(
                        latest.node, "ref", "target", "history", "edges"
                    )
                    or []
                ),
                n_commits=len(edges),
                first_seen=repo_snapshots[0].fetched_at,
                last_seen=latest.fetched_at,
                n_pages=len({snapshot.listing_id for snapshot in repo_snapshots}),
            )
            for repo_snapshots in group_rows(snapshots, "repo").values()
            for latest in repo_snapshots[-1:]
        ]

    @property
    def stream_repo_catalog(self):
        return self.repo_catalog

    @property
    def listing_commit_log(self):
        for repo in self.repo_catalog:
            for seq, edge in enumerate(repo.edges):
                date = get_nested(edge, "node", "author", "date")
                yield Row(
                    repo=repo.repo,
                    seq=seq,
                    sha=get_nested(edge, "node", "oid"),
                    author_name=get_nested(edge, "node", "author", "name"),
                    author_email=get_nested(edge, "node", "author", "email"),
                    authored_at=parse_timestamp(
                        get_nested(edge, "node", "authoredDate")
                        if date is None
                        else date
                    ),
                    committed_at=parse_timestamp(
                        get_nested(edge, "node", "committedDate")
                    ),
                    pushed_at=parse_timestamp(get_nested(edge, "node", "pushedDate")),
                    offset_minutes=parse_timestamp(date)
                    and parse_timestamp(date).utcoffset() // timedelta(minutes=1),
                )

    @property
    def normalize_headings(self):
        return [
            Row(repo, **tidy_headings(repo.readme))
            for repo in self.repo_catalog
            if repo.readme is not None
        ]

    @cached_property
    def template_submissions(self):
        repos_by_template = group_rows(self.repo_catalog, "template_of")
        catalog_by_repo = group_rows(self.repo_catalog, "repo")
        commits_by_repo = group_rows(self.listing_commit_log, "repo")
        rows = []
        for assignment_id, assignment in self.assignments.items():
            if (
                assignment.mode == "template"
                and catalog_by_repo[assignment.origin_repo,]
            ):
                repos = repos_by_template[assignment.origin_repo,]
                prefix = os.path.commonprefix([repo.name for repo in repos])
                excluded_emails = set(assignment.excluded_emails or []) - {None}
                for repo in repos:
                    login = repo.name.removeprefix(prefix)
                    commit_times = [
                        commit.authored_at
                        for commit in commits_by_repo[repo.repo,]
                        if commit.author_email not in excluded_emails
                    ]
                    row = Row(
                        assignment,
                        repo=repo.repo,
                        readme=repo.readme,
                        login=login,
                        times=commit_times,
                    )
                    rows.append(
                        Row(
                            row,
                            display_name=self.name_of(assignment_id, login),
                            own_commits=len(commit_times),
                        )
                    )
        return rows

    @property
    def readme_digest(self):
        active_submissions = [
            row for row in self.template_submissions if row.own_commits
        ]
        for row in add_row_numbers(
            active_submissions, "assignment_id", "display_name repo", "section_no"
        ):
            text = strip(row.readme or "")
            title, _, body = (
                text.partition("\n") if text.startswith("# ") else ("", "", text)
            )
            title = f"# {row.display_name}" if title in ("", "# About Me") else title
            title = (
                title if row.display_name in title else f"{title} ({row.display_name})"
            )
            yield Row(row, **tidy_headings(f"{title}\n{body}"))

    @property
    def late_work_report(self):
        for row in self.template_submissions:
            late_times = [
                time
                for time in row.times
                if time and row.deadline and time > row.deadline
            ]
            status = (
                "On time"
                if not late_times
                else "Late" if late_times == row.times else "Some late commits"
            )
            status = status if row.times else "No commits"
            yield Row(
                row,
                status=status,
                n_commits=len(row.times),
                n_late=len(late_times),
                late=late_times,
            )

    @property
    def lateness_summary(self):
        for (_, status), rows in group_rows(
            self.late_work_report, "assignment_id status"
        ).items():
            if status != "On time":
                yield Row(
                    rows[0],
                    n_repos=len(rows),
                    logins=", ".join(sorted(row.login for row in rows)),
                )

    @property
    def late_commit_times(self):
        valid_zones = zoneinfo.available_timezones()
        for row in self.late_work_report:
            for time in set(row.late):
                local_time = time.astimezone(
                    zoneinfo.ZoneInfo(
                        row.time_zone if row.time_zone in valid_zones else "UTC"
                    )
                )
                yield Row(
                    row,
                    authored_at=time,
                    label=f"{local_time:%H:%M %a, %b} {local_time.day}",
                )
