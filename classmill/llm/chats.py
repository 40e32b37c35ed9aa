"""Format chat logs as training text, dropping snapshots that are prefixes of a longer conversation.

A service that logs every request stores a new snapshot of the conversation after each exchange. Each turn gets a
rolling hash of the conversation up to that turn. A conversation whose final hash matches an intermediate hash of another
is a prefix of it and is removed by an anti-join. Only then are the texts fetched and rendered as ChatML.

The rolling hash is the sum of hashes of each turn's position and content, in four 32-bit lanes. Because it is a sum, it
can be computed over slices of a conversation, so no single task has to hold a long conversation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.text import concat, null_if_empty, strip
from classmill.llm.tasks import sanitize_text
from classmill.plans.lineage import materialize
from classmill.plans.ranking import with_running_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SPECIAL_TOKEN_PATTERN = r"<\|(im_start|im_end)\|>"
HASH_LANE_COLUMNS = ["lane_0", "lane_1", "lane_2", "lane_3"]


def _clean_turns(conversations: DataFrame) -> DataFrame:
    """Normalize each turn's role and text, and add a `key` for ordering and deduplication."""
    role = F.coalesce(
        null_if_empty(F.lower(strip(sanitize_text("role")))), F.lit("unknown")
    )
    turns = conversations.filter(F.col("conv_id").isNotNull())
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), sanitize_text("text").alias("text")
    )
    digest = F.unhex(
        F.md5(
            concat(F.length("role").cast("string"), ":", F.col("role"), F.col("text"))
        )
    )
    key = F.struct(
        F.isnull("turn").alias("is_unnumbered"), "turn", digest.alias("digest")
    )
    return turns.select("conv_id", key.alias("key"), "role", "text")


def _split_by_length(turns: DataFrame, max_turns: int) -> list[tuple[DataFrame, bool]]:
    """Return `(turns, is_long)` pairs: one for conversations that fit in a task, and one for longer ones, if any."""
    long_conversations = (
        turns.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    if not long_conversations.count():
        return [(turns, False)]
    long_conversations = materialize(long_conversations)
    return [
        (turns.join(long_conversations, "conv_id", how), how == "left_semi")
        for how in ("left_anti", "left_semi")
    ]


def _deduplicate_turns(turns: DataFrame, is_long: bool) -> DataFrame:
    """Drop duplicate turns. Short conversations are repartitioned by conv_id so that later steps reuse one shuffle."""
    return (turns if is_long else turns.repartition("conv_id")).dropDuplicates(
        ["conv_id", "key"]
    )


def _with_running_totals(
    turns: DataFrame, is_long: bool, **value_columns: Column
) -> DataFrame:
    """Add a running total of each value column per conversation, including the current turn."""
    if is_long:
        return with_running_sums(turns, ["conv_id"], ["key"], **value_columns)
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return turns.withColumns(
        {
            name: F.sum(column).over(running_window)
            for name, column in value_columns.items()
        }
    )


def _rolling_hashes(turns: DataFrame, is_long: bool) -> DataFrame:
    """Return conv_id, the 1-based position, and the rolling hashes `before` and `after` each distinct turn."""
    numbered = _with_running_totals(
        _deduplicate_turns(turns.select("conv_id", "key"), is_long),
        is_long,
        position=F.lit(1),
    )
    turn_hashes = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "position", "key.digest"), 32)
        for lane in HASH_LANE_COLUMNS
    }
    return _with_running_totals(numbered, is_long, **turn_hashes).select(
        "conv_id",
        "position",
        F.struct(
            *(
                (F.col(lane) - turn_hash).alias(lane)
                for lane, turn_hash in turn_hashes.items()
            )
        ).alias("before"),
        F.struct(*HASH_LANE_COLUMNS).alias("after"),
    )


def _find_maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return conv_id and n_copies for each distinct conversation that is not a prefix of a longer one."""
    final_hashes = hashed_turns.groupBy("conv_id").agg(
        F.max_by("after", "position").alias("hash")
    )
    deduplicated = final_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefix_hashes = (
        hashed_turns.filter(F.col("position") > 1)
        .select(F.col("before").alias("hash"))
        .distinct()
    )
    return deduplicated.join(prefix_hashes, "hash", "left_anti").drop("hash")


def format_chats(
    conversations: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of conv_id, turn, role and text as ChatML, dropping duplicate and prefix conversations.

    Returns conv_id, part, n_turns, n_copies, text and loss_spans. Each conversation is one row (part 0) unless it has
    more than `turns_per_part` turns, in which case its parts concatenate to the full transcript. Among duplicate
    conversations the smallest conv_id is kept, and n_copies counts them. loss_spans holds the start and end offsets, in
    zero-based code points, of each `trained_role` message in the row's text, including its end token.

    Conversations are compared by their ordered roles and texts, not by their turn numbers. Roles are stripped and
    lowercased, null or blank roles become `unknown`, and null texts become empty. Duplicate rows count once. Unnumbered
    turns sort last, and distinct turns with the same number are ordered by content digest. Rows with a null conv_id are
    dropped. Special tokens inside a role or text have their pipes removed so that they cannot end a turn. Other columns
    are ignored, and empty input produces empty output.
    """
    subsets = _split_by_length(_clean_turns(conversations), turns_per_part)
    maximal = _find_maximal_conversations(
        materialize(
            reduce(DataFrame.union, (_rolling_hashes(*subset) for subset in subsets))
        )
    )
    rendered = []
    for turns, is_long in subsets:
        maximal_turns = _with_running_totals(
            _deduplicate_turns(turns, is_long).join(maximal, "conv_id"),
            is_long,
            position=F.lit(1),
        )
        rendered.append(_render(maximal_turns, trained_role, turns_per_part))
    return reduce(DataFrame.union, rendered)


def _render(turns: DataFrame, trained_role: str, turns_per_part: int) -> DataFrame:
    header = concat(
        TURN_START, F.regexp_replace("role", SPECIAL_TOKEN_PATTERN, "<$1>"), "\n"
    )
    rendered = turns.select(
        "conv_id",
        F.floor((F.col("position") - 1) / turns_per_part).cast("int").alias("part"),
        "position",
        "n_copies",
        F.when(F.col("role") == trained_role, F.length(header)).alias("untrained"),
        concat(
            header,
            F.regexp_replace("text", SPECIAL_TOKEN_PATTERN, "<$1>"),
            TURN_END,
            "\n",
        ).alias("text"),
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_start = F.col("end") - F.length("text") + F.col("untrained")
    loss_span = F.when(
        span_start.isNotNull(),
        F.struct(span_start.alias("start"), (F.col("end") - 1).alias("end")),
    )
    return (
        rendered.withColumn("end", F.sum(F.length("text")).over(running_window))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "text")))["text"], ""
            ).alias("text"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )
