import base64
import re
from collections import Counter
from functools import cache, cached_property
from itertools import combinations

import numpy as np

from tests.brute_force.common import (
    WHITESPACE,
    Base,
    Row,
    get_nested,
    edit_distance,
    group_rows,
    add_row_numbers,
    parse_strict_json,
    strip,
)

TEMPLATE_KEY = "assignment_id path"
PROMPT_KEY = "assignment_id path prompt_idx"
ANSWER_KEY = "assignment_id path prompt_idx login"

cached_edit_distance = cache(edit_distance)


def parse_notebook(content):
    """Return the parsed notebook, or a rejection reason string if it is invalid."""
    try:
        notebook = parse_strict_json(content.decode())
    except ValueError:
        return "unreadable"
    return notebook if isinstance(get_nested(notebook, "cells"), list) else "no_cells"


def get_metadata_flag(cell, name):
    value = get_nested(cell, "metadata", name)
    return value if isinstance(value, bool) else None


def parse_cell(pos, cell):
    source = get_nested(cell, "source")
    text = "".join(source) if isinstance(source, list | str) else ""
    row = Row(pos=pos, cell_type=get_nested(cell, "cell_type"), text=text, raw=cell)
    row.update(
        is_question=get_metadata_flag(cell, "is_question"),
        is_poll=get_metadata_flag(cell, "is_poll"),
    )
    prefix, separator, heading = text.split("\n")[0].lower().partition(" ")
    if row.cell_type == "markdown" and separator and set(prefix) == {"#"}:
        if heading.startswith("exercise"):
            row.update(is_question=True)
        elif any(
            keyword in heading
            for keyword in (
                "poll",
                "notes for the instructors",
                "reading journal feedback",
            )
        ):
            row.update(is_question=True, is_poll=True)
    return row


def get_error_outputs(cell):
    outputs = cell["outputs"] if isinstance(cell.get("outputs"), list) else []
    return [
        output for output in outputs if get_nested(output, "output_type") == "error"
    ]


def find_closest_cell(cells, text):
    candidates = [
        (cached_edit_distance(cell.text, text, 10), cell.pos) for cell in cells
    ]
    return min(
        (pair for pair in candidates if pair[0] is not None), default=(None, None)
    )


def slugify(prompt_name):
    return re.sub(r"\A[ .0-9]+|[ .0-9]+\Z", "", prompt_name).lower().replace(" ", "_")


def split_lines(text):
    lines = re.split("\r?\n", text)
    return lines if lines[-1] else lines[:-1]


def common_subsequence_length(left, right):
    prev_row = [0] * (len(right) + 1)
    for left_item in left:
        row = [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


class Notebooks(Base):
    @cached_property
    def store(self):
        return {
            file.pick("assignment_id login path"): file
            for file in self.table("stored_files")
        }

    @cached_property
    def notebooks(self):
        return {
            key: parse_notebook(file.content)
            for key, file in self.store.items()
            if key[2].endswith(".ipynb")
        }

    @property
    def unreadable(self):
        return {
            key: reason
            for key, reason in self.notebooks.items()
            if isinstance(reason, str)
        }

    @cached_property
    def readable(self):
        return [
            Row(
                self.store[key],
                json=notebook,
                cells=[parse_cell(*cell) for cell in enumerate(notebook["cells"])],
            )
            for key, notebook in self.notebooks.items()
            if isinstance(notebook, dict)
        ]

    @property
    def notebook_cells(self):
        return [
            Row(notebook, **cell)
            for notebook in self.readable
            for cell in notebook.cells
        ]

    @property
    def clear_notebook_outputs(self):
        for notebook in self.readable:
            cells = notebook.json["cells"]
            output_counts = [
                len(cell["outputs"])
                for cell in cells
                if isinstance(get_nested(cell, "outputs"), list)
            ]
            cleared_cells = [
                (
                    {**cell, "outputs": []}
                    if isinstance(cell, dict) and "outputs" in cell
                    else cell
                )
                for cell in cells
            ]
            counts = Row(
                n_cells=len(cells),
                n_cleared=sum(map(bool, output_counts)),
                n_outputs=sum(output_counts),
            )
            yield Row(
                notebook, **counts, cleaned={**notebook.json, "cells": cleared_cells}
            )

    @property
    def notebook_prompts(self):
        for template in group_rows(self.readable, "login")["origin",]:
            questions = [cell for cell in template.cells if cell.is_question]
            for index, cell in enumerate(questions):
                first_line = cell.text.split("\n")[0]
                problem_name = get_nested(cell.raw, "metadata", "problem")
                title = re.match(f"#+[{WHITESPACE}]*(.+)\n", cell.text)
                default_name = f"{index + 1}. {title[1]}" if title else str(index + 1)
                mode = (
                    "until_prompt"
                    if cell is not questions[-1]
                    else "to_end" if cell is template.cells[-1] else None
                )
                mode = (
                    mode
                    if mode and get_metadata_flag(cell.raw, "allow_multi_cell")
                    else "next_cell"
                )
                is_optional = get_metadata_flag(cell.raw, "is_optional")
                yield Row(
                    assignment_id=template.assignment_id,
                    path=template.path,
                    prompt_idx=index,
                    prompt_name=(
                        problem_name
                        if problem_name and isinstance(problem_name, str)
                        else default_name
                    ),
                    prompt_text=cell.text,
                    is_poll=(
                        "Reading Journal feedback" in first_line
                        if cell.is_poll is None
                        else cell.is_poll
                    ),
                    is_optional=(
                        "optional" in first_line.lower()
                        if is_optional is None
                        else is_optional
                    ),
                    stop_mode=mode,
                    stop_text=(
                        questions[index + 1].text if mode == "until_prompt" else None
                    ),
                    question=cell,
                )

    @cached_property
    def answer_status(self):
        student_notebooks = group_rows(
            (notebook for notebook in self.readable if notebook.login != "origin"),
            TEMPLATE_KEY,
        )
        prompts = self.notebook_prompts
        return [
            self.answer(prompt, notebook)
            for prompt in prompts
            for notebook in student_notebooks[prompt.pick(TEMPLATE_KEY)]
        ]

    def answer(self, prompt, notebook):
        (distance, start), answer_cells = (
            find_closest_cell(notebook.cells, prompt.prompt_text),
            [],
        )
        if start is not None:
            end = {"next_cell": start + 2, "to_end": len(notebook.cells)}.get(
                prompt.stop_mode
            )
            answer_cells = notebook.cells[
                start + 1 : end
                or find_closest_cell(notebook.cells[start:], prompt.stop_text)[1]
                or 0
            ]
        text = strip("\n".join(cell.text for cell in answer_cells))
        status = (
            "missed"
            if not answer_cells
            else "answered" if text and answer_cells[-1].text else "blank"
        )
        match = Row(
            start_pos=start,
            distance=distance,
            taken=answer_cells,
            n_cells=len(answer_cells),
            status=status,
        )
        return Row(
            {**notebook, **prompt, **match},
            answer_text=text if status == "answered" else None,
        )

    @cached_property
    def answered(self):
        return sorted(
            (row for row in self.answer_status if row.answer_text),
            key=lambda row: row.pick(ANSWER_KEY),
        )

    @property
    def required(self):
        return [
            row for row in self.answer_status if not row.is_poll and not row.is_optional
        ]

    @property
    def match_prompts(self):
        return [row for row in self.answer_status if row.start_pos is not None]

    @property
    def answer_cells(self):
        return [Row(row, **cell) for row in self.answer_status for cell in row.taken]

    @property
    def code_answer_errors(self):
        rows = []
        for answer in self.answered:
            code_cells = [
                cell.raw
                for cell in answer.taken
                if cell.cell_type == "code" and strip(cell.text)
            ]
            errors = [
                get_error_outputs(cell)[0]
                for cell in code_cells
                if get_error_outputs(cell)
            ]
            execution_counts = [
                cell.get("execution_count")
                for cell in code_cells
                if not get_error_outputs(cell)
            ]
            n_unrun = sum(type(count) not in (int, float) for count in execution_counts)
            error_fields = {
                name: value
                for error in errors[:1]
                for name, value in error.items()
                if isinstance(value, str)
            }
            row = Row(
                answer,
                status="failed" if errors else "not_run" if n_unrun else "ran",
                n_code=len(code_cells),
            )
            row.update(n_failed=len(errors), n_unrun=n_unrun)
            rows += [
                Row(
                    row,
                    error_name=error_fields.get("ename"),
                    error_text=error_fields.get("evalue"),
                )
            ] * bool(code_cells)
        error_counts = Counter(
            row.pick(f"{PROMPT_KEY} error_name")
            for row in rows
            if row.error_name is not None
        )
        return [
            Row(row, n_same_error=error_counts[row.pick(f"{PROMPT_KEY} error_name")])
            for row in rows
        ]

    @property
    def uncollected_cells(self):
        notebooks_by_key = group_rows(self.readable, "assignment_id path login")
        for (assignment_id, path, _), answers in group_rows(
            self.answer_status, "assignment_id path login"
        ).items():
            template_texts = {
                "",
                *(
                    strip(cell.text)
                    for cell in notebooks_by_key[assignment_id, path, "origin"][0].cells
                ),
            }
            matches = [row for row in answers if row.start_pos is not None]
            for cell in answers[0].cells:
                statuses = {row.status for row in answers if cell in row.taken}
                if (
                    strip(cell.text) in template_texts
                    or "answered" in statuses
                    or cell.pos in {row.start_pos for row in matches}
                ):
                    continue
                preceding_prompts = [
                    (-row.start_pos, row.prompt_idx)
                    for row in matches
                    if row.start_pos < cell.pos
                ]
                reason = "unmatched_question" if cell.is_question else "outside_answer"
                reason = "judged_blank" if "blank" in statuses else reason
                yield Row(
                    answers[0],
                    **cell,
                    reason=reason,
                    after_prompt=min(preceding_prompts, default=(0, None))[1],
                )

    def file_lines(self, key):
        """Return the file's lines (cell source lines for a valid notebook), or None for a binary file."""
        if isinstance(self.notebooks.get(key), dict):
            return [
                line
                for cell in self.notebooks[key]["cells"]
                for line in split_lines(parse_cell(0, cell).text)
            ]
        content = self.store[key].content if key in self.store else b""
        text = content.decode(errors="ignore")
        return (
            split_lines(text) if text.encode() == content and "\0" not in text else None
        )

    @property
    def starter_line_changes(self):
        for key, file in self.store.items():
            starter_key = (file.assignment_id, "origin", file.path)
            if get_nested(self.store, starter_key, "content") != file.content:
                new_lines = self.file_lines(key)
                old_lines = self.file_lines(starter_key)
                counts = Row(is_binary=True, n_kept=None, n_added=None, n_removed=None)
                if new_lines is not None and old_lines is not None:
                    n_unchanged = common_subsequence_length(new_lines, old_lines)
                    counts = Row(
                        is_binary=False,
                        n_kept=n_unchanged,
                        n_added=len(new_lines) - n_unchanged,
                        n_removed=len(old_lines) - n_unchanged,
                    )
                yield Row(
                    file,
                    change="modified" if starter_key in self.store else "added",
                    **counts,
                )

    @property
    def match_threshold_sweep(self):
        for pairs in group_rows(self.answer_status, "assignment_id").values():
            distances = [
                [
                    cached_edit_distance(cell.text, row.prompt_text, 20)
                    for cell in row.cells
                ]
                for row in pairs
            ]
            for threshold in (0, 2, 5, 10, 15, 20):
                match_counts = [
                    sum(d is not None and d <= threshold for d in cell_distances)
                    for cell_distances in distances
                ]
                counts = Row(
                    n_matched=sum(n >= 1 for n in match_counts),
                    n_ambiguous=sum(n >= 2 for n in match_counts),
                )
                yield Row(
                    pairs[0], max_distance=threshold, n_pairs=len(pairs), **counts
                )

    @property
    def prompt_completion(self):
        answers_by_prompt = group_rows(self.answer_status, PROMPT_KEY)
        for prompt in self.notebook_prompts:
            rows = answers_by_prompt[prompt.pick(PROMPT_KEY)]
            counts = {
                f"n_{status}": sum(row.status == status for row in rows)
                for status in ("answered", "blank", "missed")
            }
            last_saved_at = max((row.saved_at for row in rows), default=None)
            yield Row(
                prompt,
                **counts,
                n_distinct=len({row.answer_text for row in rows} - {None}),
                last_saved_at=last_saved_at,
            )

    @property
    def stream_prompt_completion(self):
        return [row for row in self.prompt_completion if row.last_saved_at]

    @property
    def answer_counts(self):
        for (assignment_id, _), rows in group_rows(
            self.answer_status, TEMPLATE_KEY
        ).items():
            students = [
                ("Total", ""),
                *sorted(
                    {
                        (self.name_of(assignment_id, row.login), row.login)
                        for row in rows
                    }
                ),
            ]
            counts = Counter(
                (index, login)
                for row in rows
                if row.answer_text
                for index in (row.prompt_idx, -1)
                for login in (row.login, "")
            )
            for index, name in {
                (-1, "Total"),
                *(row.pick("prompt_idx prompt_name") for row in rows),
            }:
                for column_no, (student, login) in enumerate(students):
                    column = Row(login=login, student=student, column_no=column_no)
                    yield Row(
                        rows[0],
                        prompt_idx=index,
                        prompt_name=name,
                        **column,
                        n_answered=counts[index, login],
                    )

    @property
    def missing_answers(self):
        unanswered = add_row_numbers(
            (row for row in self.required if not row.answer_text),
            TEMPLATE_KEY,
            "prompt_idx login",
            "line_no",
        )
        return [
            Row(row, message=f"{row.status.title()} {row.prompt_name}: {row.login}")
            for row in unanswered
        ]

    @property
    def answers_by_length(self):
        answer_groups = group_rows(self.answered, f"{PROMPT_KEY} answer_text").values()
        distinct_answers = [
            Row(rows[0], n_students=len(rows), n_chars=len(rows[0].answer_text))
            for rows in answer_groups
        ]
        return add_row_numbers(
            distinct_answers, PROMPT_KEY, "n_chars login", "length_rank"
        )

    @property
    def similar_answer_pairs(self):
        long_answers = [
            row
            for row in self.answers_by_length
            if row.n_chars >= 80 and not row.is_poll
        ]
        for rows in group_rows(long_answers, PROMPT_KEY).values():
            for a, b in combinations(sorted(rows, key=lambda row: row.login), 2):
                if distance := edit_distance(a.answer_text, b.answer_text, 10):
                    yield Row(a, login_a=a.login, login_b=b.login, distance=distance)

    def combined(self, answers, suffix, with_names):
        for (assignment_id, path), template_answers in group_rows(
            sorted(answers, key=lambda row: row.pick(ANSWER_KEY)), TEMPLATE_KEY
        ).items():
            cells = []
            for rows in group_rows(template_answers, "prompt_idx").values():
                cells.append(
                    Row(rows[0], **rows[0].question, role="question", login=None)
                )
                for row in rows:
                    name_cell = Row(
                        row,
                        role="name",
                        cell_type="markdown",
                        text=f"#### {self.name_of(assignment_id, row.login)}",
                    )
                    cells += [name_cell] * with_names + [
                        Row(row, **cell, role="answer") for cell in row.taken
                    ]
            out_name = f"{path.removesuffix('.ipynb')}{suffix}.ipynb"
            yield from (
                Row(cell, cell_no=cell_no, out_name=out_name)
                for cell_no, cell in enumerate(cells)
            )

    @property
    def responses_notebook(self):
        return self.combined(self.answers_by_length, "_responses", with_names=False)

    @property
    def named_responses_notebook(self):
        return self.combined(self.answered, "_responses_with_names", with_names=True)

    @property
    def poll_results(self):
        for row in group_rows(self.answered, "is_poll")[True,]:
            slug = slugify(row.prompt_name)
            response = strip("".join(cell.text for cell in row.taken))
            yield Row(
                row,
                slug=slug,
                student=self.name_of(row.assignment_id, row.login),
                response=response,
            )

    @property
    def top_poll_responses(self):
        for rows in group_rows(self.poll_results, PROMPT_KEY).values():
            counts = Counter(
                re.sub(f"[{WHITESPACE}]+", " ", row.response.lower()) for row in rows
            )
            for rank, (response, n) in enumerate(
                sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:5], 1
            ):
                yield Row(
                    rows[0],
                    place=rank,
                    response=response,
                    n_students=n,
                    share=n / len(rows),
                )

    @cached_property
    def after_download(self):
        payloads = {
            blob.sha: base64.b64decode(blob.content_b64)
            for blob in self.table("git_blobs")
        }
        fetched_files = [
            Row(file, content=payloads[file.sha])
            for file in self.sql("wanted_files")
            if file.sha in payloads
        ]
        refreshed = Notebooks(self.data_dir)
        refreshed.store = self.store | {
            file.pick("assignment_id login path"): file for file in fetched_files
        }
        return refreshed

    @property
    def refresh_answer_status(self):
        old, new = (
            {row.pick(ANSWER_KEY): row for row in snapshot.answer_status}
            for snapshot in (self, self.after_download)
        )
        for key in {*old, *new}:
            before, after = (
                (
                    get_nested(snapshot, key, "status"),
                    get_nested(snapshot, key, "answer_text"),
                )
                for snapshot in (old, new)
            )
            if before != after:
                change_type = (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
                values = Row(
                    change=change_type,
                    old_status=before[0],
                    new_status=after[0],
                    new_text=after[1],
                )
                yield Row(zip(ANSWER_KEY.split(), key), **values)

    @property
    def student_gradebook(self):
        commits, required_answers = (
            group_rows(rows, "assignment_id login")
            for rows in (self.sql("student_commits"), self.required)
        )
        submissions = [
            Row(self.assignments[row.assignment_id], **row)
            for row in self.sql("student_submissions")
        ]
        for (org, login), repos in group_rows(submissions, "org login").items():
            totals = Counter()
            for repo in repos:
                student_commits, exercises = (
                    commits[repo.assignment_id, login],
                    required_answers[repo.assignment_id, login],
                )
                is_late = any(
                    repo.deadline and commit.authored_at > repo.deadline
                    for commit in student_commits
                )
                totals.update(
                    n_repos=1,
                    n_commits=len(student_commits),
                    n_idle=int(not student_commits),
                    n_late=int(is_late),
                )
                totals.update(
                    n_required=len(exercises),
                    n_answered=sum(row.status == "answered" for row in exercises),
                )
            completion_rate = (
                totals["n_answered"] / totals["n_required"]
                if totals["n_required"]
                else None
            )
            name = self.name_of(repos[0].assignment_id, login)
            yield Row(
                totals,
                org=org,
                login=login,
                display_name=name,
                completion=completion_rate,
            )

    @property
    def prompt_difficulty_model(self):
        """Fit an L2-regularized Rasch model of prompt difficulty using Newton's method with the full Hessian."""
        rows = self.required
        rows_by_prompt = group_rows(rows, PROMPT_KEY)
        param_index = {
            key: index
            for index, key in enumerate([*rows_by_prompt, *group_rows(rows, "login")])
        }
        student_indices, prompt_indices = (
            np.array([param_index[row.pick(key)] for row in rows], int)
            for key in ("login", PROMPT_KEY)
        )
        labels = np.array([row.status == "answered" for row in rows])
        params = np.zeros(len(param_index))
        for _ in range(12):
            probabilities = 1 / (
                1 + np.exp(params[prompt_indices] - params[student_indices])
            )
            gradient = params.copy()
            hessian = np.eye(len(param_index))
            for indices, other_indices, sign in (
                (student_indices, prompt_indices, 1),
                (prompt_indices, student_indices, -1),
            ):
                np.add.at(gradient, indices, sign * (probabilities - labels))
                np.add.at(
                    hessian, (indices, indices), probabilities * (1 - probabilities)
                )
                np.add.at(
                    hessian,
                    (indices, other_indices),
                    -probabilities * (1 - probabilities),
                )
            params -= np.linalg.solve(hessian, gradient)
        for key, prompt_rows in rows_by_prompt.items():
            counts = Row(
                n_students=len(prompt_rows),
                n_answered=sum(row.status == "answered" for row in prompt_rows),
            )
            yield Row(
                prompt_rows[0],
                **counts,
                answer_chance=float(1 / (1 + np.exp(params[param_index[key]]))),
            )
