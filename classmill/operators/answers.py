"""Extract prompts from starter notebooks and each student's answers to them.

Student notebooks are joined to their template's prompts once. All further processing is row-local, so the work is
evenly distributed across tasks regardless of class size. Long prompts are the exception: their edit distances cost
more than a shuffle, so cell texts are deduplicated across students and each distinct text is compared only once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName
from classmill.functions.hashes import digest
from classmill.functions.text import first_line, null_if_empty, strip
from classmill.operators.notebooks import (
    TEMPLATE_KEY,
    notebook_cells,
    filter_student_rows,
    filter_template_rows,
)
from classmill.operators.quarantine import filter_accepted
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import (
    materialize,
    materialize_with_metrics,
    with_column_evaluated_once,
)
from classmill.plans.skew import HotKeys, lookup_join

PROMPT_KEY = [*TEMPLATE_KEY, "prompt_idx"]
ANSWER_KEY = [*PROMPT_KEY, "login"]
STATUSES = ["answered", "blank", "missed"]
STATUS_COLUMNS = [*ANSWER_KEY, "status", "n_cells", "answer_text"]

# Maximum edit distance at which a cell still matches a prompt.
MAX_DISTANCE = 10
# Prompts with at least this many characters are compared with each distinct text only once. Even with a threshold,
# the runtime of Spark's levenshtein grows superlinearly with length.
LONG_PROMPT = 200
# Captures a prompt's leading heading as its title, provided more text follows.
TITLE_PATTERN = r"(?dU)\A#+\s*(.+)\n"
# A prompt with no explicit poll flag is a poll if its first line contains this text (case-sensitive).
POLL_MARKER = "Reading Journal feedback"


def build_prompts(notebooks: DataFrame) -> DataFrame:
    """Return one row per question cell in the starter notebooks, with its index, name and answer boundary.

    `stop_mode` defaults to `next_cell`. For questions that allow multi-cell answers, it is `until_prompt` if
    another prompt follows, or `to_end` if the question is the notebook's last cell.
    """
    template_window = Window.partitionBy(*TEMPLATE_KEY).orderBy("pos")
    questions = (
        notebook_cells(filter_template_rows(notebooks))
        .filter("is_question")
        .withColumns(
            {
                "number": F.row_number().over(template_window),
                "next_text": F.lead("text").over(template_window),
            }
        )
    )
    numbered_title = F.concat_ws(
        ". ", "number", null_if_empty(F.regexp_extract("text", TITLE_PATTERN, 1))
    )
    until_prompt = F.col("allow_multi_cell") & F.isnotnull("next_text")
    to_end = F.col("allow_multi_cell") & (F.col("pos") == F.col("n_cells") - 1)
    prompts = questions.select(
        *TEMPLATE_KEY,
        (F.col("number") - 1).alias("prompt_idx"),
        F.coalesce(null_if_empty("problem"), numbered_title).alias("prompt_name"),
        F.col("text").alias("prompt_text"),
        F.coalesce("is_poll", first_line("text").contains(POLL_MARKER)).alias(
            "is_poll"
        ),
        F.coalesce("is_optional", first_line("text").rlike("(?i)optional")).alias(
            "is_optional"
        ),
        F.when(until_prompt, "until_prompt")
        .when(to_end, "to_end")
        .otherwise("next_cell")
        .alias("stop_mode"),
        F.when(until_prompt, F.col("next_text")).alias("stop_text"),
        F.col("pos").alias("prompt_pos"),
    )
    # Materialize to give Spark accurate size statistics. If it can broadcast the prompts, notebooks are not shuffled.
    prompts, metrics = materialize_with_metrics(
        prompts, max_length=F.zeroifnull(F.max(F.length("prompt_text")))
    )
    return prompts.withMetadata("prompt_text", metrics)


def is_required() -> Column:
    """Return a predicate that is true for prompts that are neither polls nor optional."""
    return ~F.col("is_poll") & ~F.col("is_optional")


def _join_prompts(notebooks: DataFrame, prompts: DataFrame) -> DataFrame:
    return lookup_join(
        filter_student_rows(filter_accepted(notebooks)), prompts, TEMPLATE_KEY
    )


def _cells_within_distance(
    texts: ColumnOrName, prompt_col: str, max_distance: int, first_pos: Column | int = 0
) -> Column:
    """Return the `distance` and `pos` of each text within `max_distance` edits of `prompt_col`."""

    def score_cell(text: Column, pos: Column) -> Column:
        distance = F.when(text == F.col(prompt_col), 0).otherwise(
            F.levenshtein(text, prompt_col, max_distance)
        )
        return F.struct(distance.alias("distance"), (pos + first_pos).alias("pos"))

    return F.filter(F.transform(texts, score_cell), lambda cell: cell["distance"] >= 0)


def _closest_cell(
    prompt_col: str,
    prompt_idx: Column,
    first_pos: Column,
    max_distance: int,
    has_scores: bool,
) -> Column:
    """Return the `distance` and `pos` of the cell at or after `first_pos` that best matches a prompt, or null.

    Ties go to the earliest cell. Most prompts match exactly and skip the edit distance computation. If `has_scores`
    is true, long prompts without an exact match use the precomputed `scores` column.
    """
    texts = F.slice("texts", first_pos + 1, F.array_size("texts"))
    exact_pos = F.array_position(texts, F.col(prompt_col)).cast("int")
    closest = F.when(
        exact_pos > 0,
        F.struct(F.lit(0).alias("distance"), (first_pos + exact_pos - 1).alias("pos")),
    )
    if has_scores:
        prompt_scores = F.filter(
            "scores",
            lambda s: (s["prompt_idx"] == prompt_idx) & (s["cell"]["pos"] >= first_pos),
        )
        closest = closest.when(
            _uses_precomputed_scores(prompt_col), F.array_min(prompt_scores["cell"])
        )
    return closest.otherwise(
        F.array_min(_cells_within_distance(texts, prompt_col, max_distance, first_pos))
    )


def _uses_precomputed_scores(prompt_col: str) -> Column:
    return (F.length(prompt_col) >= LONG_PROMPT) & ~F.array_contains(
        "texts", F.col(prompt_col)
    )


def find_candidate_cells(
    notebooks: DataFrame, prompts: DataFrame, max_distance: int
) -> DataFrame:
    """Return fuzzy match candidates, prefiltered by length, for each long prompt with no exact match in a notebook."""
    pairs = _join_prompts(
        notebooks, prompts.withColumn("length", F.length("prompt_text"))
    )
    cells = pairs.filter(_uses_precomputed_scores("prompt_text")).select(
        "*", F.posexplode("texts").alias("pos", "text")
    )
    has_similar_length = F.abs(F.length("text") - F.col("length")) <= max_distance
    return cells.filter(has_similar_length).select(
        *ANSWER_KEY, "pos", "text", digest("text").alias("digest")
    )


def compute_candidate_distances(
    copies: DataFrame, prompts: DataFrame, max_distance: int
) -> DataFrame:
    """Return the edit `distance` from each distinct candidate text to its prompt, or -1 if above `max_distance`."""
    distinct_texts = copies.select(*PROMPT_KEY, "digest", "text").distinct()
    pairs = lookup_join(
        distinct_texts, prompts.select(*PROMPT_KEY, "prompt_text"), PROMPT_KEY
    )
    # The data is small but expensive to process. Repartition explicitly so Spark does not run it all in one task.
    pairs = pairs.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, *PROMPT_KEY, "digest"
    )
    return pairs.select(
        *PROMPT_KEY,
        "digest",
        F.levenshtein("text", "prompt_text", max_distance).alias("distance"),
    )


def _with_scores(
    notebooks: DataFrame, prompts: DataFrame, max_distance: int
) -> DataFrame:
    """Add a `scores` column with the fuzzy matches for long prompts that have no exact match in the notebook."""
    notebooks = materialize(
        filter_student_rows(notebooks).filter(F.isnull("rejection"))
    )
    join_key = [*PROMPT_KEY, "digest"]
    candidates = materialize(find_candidate_cells(notebooks, prompts, max_distance))
    matches = materialize(
        compute_candidate_distances(candidates, prompts, max_distance)
    ).filter(F.col("distance") >= 0)
    scored = HotKeys(candidates, join_key).join(
        candidates, matches, join_key, spread_by="login"
    )
    score = F.struct("prompt_idx", F.struct("distance", "pos").alias("cell"))
    scores = materialize(
        scored.groupBy(*FILE_KEY).agg(F.collect_list(score).alias("scores"))
    )
    return notebooks.join(scores, FILE_KEY, "left")


def match_prompts(
    notebooks: DataFrame, prompts: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one row per prompt and student notebook, with the match's `start_pos` and `distance` (null if none)."""
    has_scores = (
        prompts.schema["prompt_text"].metadata.get("max_length", math.inf)
        >= LONG_PROMPT
    )
    pairs = _join_prompts(
        _with_scores(notebooks, prompts, max_distance) if has_scores else notebooks,
        prompts,
    )
    match = _closest_cell(
        "prompt_text", F.col("prompt_idx"), F.lit(0), max_distance, has_scores
    )
    match_columns = {
        "start_pos": F.col("match.pos"),
        "distance": F.col("match.distance"),
    }
    return (
        with_column_evaluated_once(pairs, "match", match)
        .withColumns(match_columns)
        .drop("match")
    )


def slice_answer_cells(cells: str) -> Column:
    """Slice the per-cell array column `cells` to the elements that belong to the row's answer."""
    return F.slice(cells, F.col("start_pos") + 2, F.col("n_cells"))


def extract_answers(
    notebooks: DataFrame, prompts: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the `match_prompts` rows with each answer's `n_cells`, `status` and, if answered, `answer_text`."""
    matched = match_prompts(notebooks, prompts, max_distance)
    start = F.col("start_pos")
    stop_mode = F.col("stop_mode")
    n_following = F.array_size("texts") - start - 1
    stop = _closest_cell(
        "stop_text",
        F.col("prompt_idx") + 1,
        start,
        max_distance,
        "scores" in matched.columns,
    )
    n_cells = (
        F.when(stop_mode == "next_cell", (n_following > 0).cast("int"))
        .when(stop_mode == "to_end", n_following)
        .otherwise(stop["pos"] - start - 1)
    )
    spans = with_column_evaluated_once(
        matched, "n_cells", F.greatest(n_cells, F.lit(0))
    ).drop("scores")
    last_cell_has_text = F.get("texts", start + F.col("n_cells")) != ""
    text = F.when(
        last_cell_has_text,
        null_if_empty(strip(F.array_join(slice_answer_cells("texts"), "\n"))),
    )
    status = (
        F.when(F.col("n_cells") == 0, "missed")
        .when(F.isnull("answer_text"), "blank")
        .otherwise("answered")
    )
    return with_column_evaluated_once(spans, "answer_text", text).withColumn(
        "status", status
    )


def answered(answers: DataFrame) -> DataFrame:
    """Filter the output of `extract_answers` to rows with a non-null `answer_text`."""
    return answers.filter(F.isnotnull("answer_text"))


def answer_cells(answers: DataFrame) -> DataFrame:
    """Explode each answer into one row per cell, including empty cells."""
    cells = F.zip_with(
        slice_answer_cells("cell_types"),
        slice_answer_cells("texts"),
        lambda cell_type, text: F.struct(
            cell_type.alias("cell_type"), text.alias("text")
        ),
    )
    return answers.select(
        *ANSWER_KEY, "start_pos", F.posexplode(cells).alias("offset", "cell")
    ).select(
        *ANSWER_KEY, (F.col("start_pos") + F.col("offset") + 1).alias("pos"), "cell.*"
    )


def sweep_thresholds(
    notebooks: DataFrame,
    prompts: DataFrame,
    thresholds: Sequence[int] = (0, 2, 5, 10, 15, 20),
) -> DataFrame:
    """Count total, matched and ambiguous prompt-notebook pairs per assignment and edit distance threshold.

    A pair is ambiguous if more than one cell matches. Distances are computed once, at the largest threshold; the two
    smallest distances of each pair determine its result for every threshold.
    """
    distances = F.sort_array(
        _cells_within_distance("texts", "prompt_text", max(thresholds))["distance"]
    )

    def count_within_threshold(distance_col: str) -> Column:
        return F.sum(
            F.when(
                F.col(distance_col) <= F.col("max_distance"), F.col("count")
            ).otherwise(0)
        )

    return (
        with_column_evaluated_once(
            _join_prompts(notebooks, prompts), "distances", distances
        )
        .groupBy(
            "assignment_id",
            F.get("distances", 0).alias("least"),
            F.get("distances", 1).alias("second"),
        )
        .count()
        .withColumn("max_distance", F.explode(F.lit(list(thresholds))))
        .groupBy("assignment_id", "max_distance")
        .agg(
            F.sum("count").alias("n_pairs"),
            count_within_threshold("least").alias("n_matched"),
            count_within_threshold("second").alias("n_ambiguous"),
        )
    )
