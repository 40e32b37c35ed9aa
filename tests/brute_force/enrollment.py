import hashlib
import re
import unicodedata
from functools import cached_property
from html.parser import HTMLParser
from itertools import accumulate, groupby
from urllib.parse import quote

from tests.brute_force.common import (
    WHITESPACE,
    Base,
    Row,
    group_rows,
    add_row_numbers,
    strip,
)

YEARS = dict(
    FF="First-year",
    SO="Sophomore",
    JR="Junior",
    SR="Senior",
    TF="Transfer",
    XR="Cross-registered",
)


class ClassListParser(HTMLParser):
    """Parse the first class list table into rows, capturing each cell's raw HTML, text and image sources."""

    def __init__(self, html):
        super().__init__()
        self.html = html
        self.line_starts = [0, *accumulate(len(line) + 1 for line in html.split("\n"))]
        self.rows = []
        self.cell = None
        self.place = "before"
        self.in_head = False
        self.feed(html)
        self.close()

    def offset_in_page(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attributes):
        attributes = dict(reversed(attributes))
        if (
            self.place == "before"
            and tag == "table"
            and attributes.get("id") == "pg0_V_ggClassList"
        ):
            self.place = "inside"
        elif self.place != "inside":
            return
        elif tag == "thead":
            self.in_head = True
        elif tag == "tr":
            self.rows.append(
                Row(in_head=self.in_head, th=[], td=[], text=[], open=True)
            )
        elif tag in ("td", "th"):
            self.cell = Row(
                start=self.offset_in_page() + len(self.get_starttag_text()),
                text=[],
                images=[],
            )
            self.rows[-1][tag].append(self.cell)
        elif tag == "img" and self.cell:
            self.cell.images.append(attributes.get("src") or "")

    def handle_endtag(self, tag):
        if self.place != "inside":
            return
        if tag == "table":
            self.place = "after"
        elif tag == "thead":
            self.in_head = False
        elif tag == "tr":
            self.rows[-1]["open"] = False
        elif tag in ("td", "th"):
            self.cell["html"], self.cell = (
                strip(self.html[self.cell.start : self.offset_in_page()]),
                None,
            )

    def handle_data(self, text):
        if self.rows and self.rows[-1].open:
            self.rows[-1].text.append(text)
        if self.cell:
            self.cell.text.append(text)


def parse_heading(rows):
    fields = [
        strip(field)
        for field in next(("".join(row.text) for row in rows if row.in_head), "").split(
            "|"
        )
    ]
    term = len(fields) == 4 and re.search("(Spring|Fall) Term - ([0-9]{4})", fields[0])
    course = term and re.match("(.+)-0([0-9]+)", fields[2])
    return course and Row(
        course_number=course[1],
        section=course[2],
        season=term[1],
        course_year=int(term[2]),
        course_name=fields[3],
        title=f"{course[1]} §{course[2]} {term[1]} {term[2]}",
        deck_name=f"{course[1]} §{int(course[2])} {term[1][:2]}{term[2][2:]}",
    )


def parse_page(page):
    rows = ClassListParser(page.html).rows
    headers = [row.th for row in rows if row.th]
    columns = (
        [cell.html or f"_{index}" for index, cell in enumerate(headers[0])]
        if len(headers) == 1
        else []
    )
    data = [
        row.td for row in rows if columns and not row.th and len(row.td) == len(columns)
    ]
    return Row(page, columns=columns, data=data, course=parse_heading(rows))


def normalize_name(name, strip_accents=False):
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        char
        for char in decomposed
        if not (strip_accents and unicodedata.category(char) == "Mn")
    ).lower()


class Enrollment(Base):
    @cached_property
    def class_lists(self):
        return [parse_page(page) for page in self.table("enrollment_pages")]

    def page_problem(self, page):
        if not page.data or not page.course:
            return "heading" if page.data else "table"
        return None if {"Class", "Status"} <= set(page.columns) else "columns"

    @property
    def class_list_cells(self):
        for page in self.class_lists:
            for row_idx, cells in enumerate(page.data):
                for col_idx, (name, cell) in enumerate(zip(page.columns, cells)):
                    yield Row(
                        page,
                        row_idx=row_idx,
                        col_idx=col_idx,
                        column_name=name,
                        cell_html=cell.html,
                    )

    @property
    def course_headers(self):
        return [Row(page, **page.course) for page in self.class_lists if page.course]

    @cached_property
    def enrollment_records(self):
        records = []
        for page in (page for page in self.class_lists if not self.page_problem(page)):
            for row_idx, cells in enumerate(page.data):
                year_code, status = (
                    cells[page.columns.index(column)].html
                    for column in ("Class", "Status")
                )
                cell = next((cell for cell in cells if cell.images), None)
                name = cell and re.search(
                    f"(.+?), ([^{WHITESPACE}]+)",
                    strip("".join(cell.text)).replace("_", " "),
                )
                if name and re.findall(r"\w+", status)[:1] == ["Registered"]:
                    full_name, (_, dot, ext) = f"{name[2]} {name[1]}", cell.images[
                        0
                    ].rpartition(".")
                    names = Row(
                        first_name=name[2],
                        last_name=name[1],
                        full_name=full_name,
                        class_year=YEARS.get(year_code),
                    )
                    photo = Row(
                        image_src=cell.images[0],
                        image_dst=f"{full_name}.{ext}" if dot and ext else None,
                    )
                    records.append(
                        Row(page, **page.course, row_idx=row_idx, **names, **photo)
                    )
        return records

    @property
    def nickname_entries(self):
        for file in self.files("nicknames"):
            for line_no, line in enumerate(re.split("\r?\n", file.content), 1):
                if match := re.match(
                    f'(.+?)[{WHITESPACE}]*["“](.+)["”][{WHITESPACE}]*(.+)', line
                ):
                    names = Row(
                        first_name=match[1], nickname=match[2], last_name=match[3]
                    )
                    yield Row(file, line_no=line_no, line=line, status="read", **names)
                elif strip(line):
                    names = Row(first_name=None, nickname=None, last_name=None)
                    yield Row(
                        file, line_no=line_no, line=line, status="unread", **names
                    )

    @property
    def enrollment_nicknames(self):
        def add_join_key(row):
            return Row(
                row,
                key=(
                    row.org,
                    normalize_name(row.first_name),
                    normalize_name(row.last_name),
                ),
            )

        entries_by_key = group_rows(
            (add_join_key(entry) for entry in self.nickname_entries if entry.nickname),
            "key",
        )
        for record in map(add_join_key, self.enrollment_records):
            nicknames = [entry.nickname for entry in entries_by_key[record.key,]]
            yield Row(
                record,
                nickname=min(nicknames, default=record.first_name),
                matched=bool(nicknames),
            )

    @property
    def enrollment_roster_links(self):
        roster = group_rows(
            (
                Row(row, key=normalize_name(row.display_name, True))
                for row in self.roster_names
            ),
            "org key",
        )
        for record in self.enrollment_nicknames:
            name_variants = [record.full_name, f"{record.nickname} {record.last_name}"]
            logins = {
                row.login
                for name in name_variants
                for row in roster[record.org, normalize_name(name, True)]
            }
            status = {0: "unmatched", 1: "linked"}.get(len(logins), "ambiguous")
            yield Row(
                record,
                status=status,
                n_candidates=len(logins),
                login=min(logins) if len(logins) == 1 else None,
            )

    @property
    def enrollment_history(self):
        enrollments = group_rows(self.enrollment_records, "page_id full_name")
        snapshots_by_course = group_rows(
            (page for page in self.course_headers if page.data), "org title"
        )
        for org, title, name in group_rows(
            self.enrollment_records, "org title full_name"
        ):
            snapshots = sorted(
                snapshots_by_course[org, title],
                key=lambda page: page.pick("saved_at page_id"),
            )
            runs = [
                list(run)
                for _, run in groupby(
                    snapshots, key=lambda page: bool(enrollments[page.page_id, name])
                )
            ]
            for run, next_run in zip(runs, [*runs[1:], None]):
                if enrollments[run[0].page_id, name]:
                    validity = Row(
                        valid_from=run[0].saved_at,
                        valid_to=next_run and next_run[0].saved_at,
                    )
                    yield Row(
                        run[0],
                        first_page_id=run[0].page_id,
                        full_name=name,
                        n_saves=len(run),
                        **validity,
                    )

    def media(self, folder):
        return {
            file.pick("page_id path"): file.content
            for file in self.table("media_files")
            if file.folder == folder
        }

    @cached_property
    def photos(self):
        saved_media = self.media("saved")
        records = [
            record
            for record in self.enrollment_records
            if record.pick("page_id image_src") in saved_media
        ]
        return {
            row.pick("page_id image_dst"): saved_media[row.page_id, row.image_src]
            for row in records
            if row.image_dst
        }

    @property
    def flashcard_deck(self):
        saved_media = self.media("saved")
        for card in add_row_numbers(
            self.enrollment_records, "page_id", "row_idx", "card_no"
        ):
            has_photo = (
                bool(card.image_dst) and card.pick("page_id image_src") in saved_media
            )
            yield Row(
                card,
                text_2=card.full_name,
                picture_1=card.image_dst,
                text_1="",
                has_photo=has_photo,
            )

    @property
    def contact_sheet(self):
        for card in self.flashcard_deck:
            image_url = (
                card.image_dst and f"./{quote(card.deck_name)}/{quote(card.image_dst)}"
            )
            yield Row(
                card, figure_no=card.card_no, caption=card.full_name, img_src=image_url
            )

    @property
    def deck_media_sync(self):
        deck = self.media("deck")
        page_ids = {record.page_id for record in self.enrollment_records}
        referenced_keys = {
            record.pick("page_id image_dst")
            for record in self.enrollment_records
            if record.image_dst
        }
        for key in referenced_keys | {key for key in deck if key[0] in page_ids}:
            if key in self.photos:
                action = (
                    "copied"
                    if key not in deck
                    else "unchanged" if deck[key] == self.photos[key] else "replaced"
                )
            else:
                action = (
                    "no_source"
                    if key in referenced_keys
                    else "ignored" if "/" in key[1] else "deleted"
                )
            content = (
                None if action == "deleted" else self.photos.get(key, deck.get(key))
            )
            md5 = None if content is None else hashlib.md5(content).hexdigest()
            yield Row(
                page_id=key[0], path=key[1], action=action, md5=md5, content=content
            )

    @property
    def deck_folder_publish(self):
        cards = group_rows(self.enrollment_records, "page_id image_dst")
        for row in self.deck_media_sync:
            if row.content is not None:
                yield Row(
                    row,
                    n_bytes=len(row.content),
                    n_cards=len(cards[row.page_id, row.path]),
                )
