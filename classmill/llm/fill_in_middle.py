"""Fill-in-the-middle (FIM) examples: move a random span of each text to the end, so that a model learns to infill it.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts are never
split into individual units. A wavelet matrix over character classes counts the units and locates the two split points,
and Spark expressions then concatenate the segments. No shuffle is needed.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import concat
from classmill.llm.arrays import binary_buffers, lengths_to_offsets, text_slices
from classmill.llm.draws import random_draws
from classmill.llm.tasks import sanitize_text
from classmill.llm.wavelet_matrix import WaveletMatrix

CLASS_BITS = 2
OTHER, SPACE, STOP, LINE_FEED = range(1 << CLASS_BITS)
CLASS_MEMBERS = {SPACE: b" \t", STOP: b".!?", LINE_FEED: b"\n"}
BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, members in CLASS_MEMBERS.items()
            if byte in members
        ),
        OTHER,
    )
    for byte in range(256)
)
# The bytes that follow the lead byte of a multi-byte UTF-8 character.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# A unit ends at a character in one of these classes, or at the end of the text.
UNIT_DELIMITERS = {
    "line": [LINE_FEED],
    "sentence": [STOP, LINE_FEED],
    "word": [SPACE, LINE_FEED],
    "character": [OTHER, SPACE, STOP, LINE_FEED],
}


class SentinelTokens(NamedTuple):
    """The sentinel tokens that mark the start of each segment in a FIM example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def can_be_confused(self) -> bool:
        """Return whether a sentinel contains another, or could match across a segment-sentinel boundary."""
        return any(
            (i != j and first in second)
            or any(second.startswith(first[offset:]) for offset in range(1, len(first)))
            for (i, first), (j, second) in product(enumerate(self), repeat=2)
        )


def find_split_points(
    texts: pa.Array, first_draws: np.ndarray, second_draws: np.ndarray, unit: str
) -> pa.StructArray:
    """Return each text's unit count `n` and the prefix and middle lengths, in code points, selected by its two draws."""
    char_classes = (
        binary_buffers(texts)[0]
        .tobytes()
        .translate(BYTE_CLASS_TABLE, UTF8_CONTINUATION_BYTES)
    )
    matrix = WaveletMatrix(np.frombuffer(char_classes, np.uint8), CLASS_BITS)
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    starts, ends = offsets[:-1], offsets[1:]
    has_text = ends > starts
    n_units = matrix.rank(UNIT_DELIMITERS[unit], starts, ends - has_text) + has_text
    split_indices = np.sort(
        [first_draws % (n_units + 1), second_draws % (n_units + 1)], axis=0
    )
    prefix_ends, middle_ends = (
        matrix.select(UNIT_DELIMITERS[unit], starts, ends, indices)
        for indices in split_indices
    )
    columns = {
        "n": n_units,
        "prefix_chars": prefix_ends - starts,
        "middle_chars": middle_ends - prefix_ends,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply the FIM transform and return doc_id, the unit count `n`, `form`, prefix_chars, middle_chars and `output`.

    Both split points are sampled uniformly from the unit boundaries, including the start and end of the text, so any
    segment may be empty. About `percent` of the texts are transformed: `suffix_first_percent` of those as `spm` (suffix,
    prefix, middle) and the others as `psm`. The rest stay `plain`, with null lengths. Texts containing a sentinel also
    stay `plain`, as do null and empty texts, whose output is empty.

    Each text is processed whole regardless of length, using about five bytes of working memory per input byte. Rows are
    processed independently: duplicate rows produce identical results, and rows with a null doc_id share the same random
    draws. Other columns are ignored, and empty input produces empty output.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(
            f"The unit must be one of {', '.join(UNIT_DELIMITERS)}, not {unit!r}"
        )
    if markers.can_be_confused():
        raise ValueError(f"Texts could not be restored with these markers: {markers}")

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def split_points_udf(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        return pa.concat_arrays(
            [
                find_split_points(texts[rows], *draws[:, rows], unit)
                for rows in text_slices(texts)
            ]
        )

    text, (first_split_draw, second_split_draw, fim_draw, order_draw) = F.col(
        "text"
    ), random_draws(seed, 4)
    has_sentinel = (
        text.contains(markers.prefix)
        | text.contains(markers.suffix)
        | text.contains(markers.middle)
    )
    form = (
        F.when((text == "") | has_sentinel | (fim_draw % 100 >= percent), "plain")
        .when(order_draw % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    docs_with_splits = docs.select(
        "doc_id", sanitize_text("text").alias("text")
    ).withColumns(
        {
            "cuts": split_points_udf(text, first_split_draw, second_split_draw),
            "form": form,
        }
    )
    prefix_chars = F.col("cuts.prefix_chars")
    middle_chars = F.col("cuts.middle_chars")
    prefix = concat(markers.prefix, F.left(text, prefix_chars))
    middle = concat(markers.middle, F.substr(text, prefix_chars + 1, middle_chars))
    suffix = concat(markers.suffix, F.substr(text, prefix_chars + middle_chars + 1))
    output = (
        F.when(F.col("form") == "psm", concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
    is_transformed = F.col("form") != "plain"
    return docs_with_splits.select(
        "doc_id",
        "cuts.n",
        "form",
        F.when(is_transformed, prefix_chars).alias("prefix_chars"),
        F.when(is_transformed, middle_chars).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(markers: SentinelTokens = SentinelTokens()) -> Column:
    """Reconstruct the original text from the `output` and `form` columns."""
    context, middle = (
        F.substring_index("output", markers.middle, side) for side in (1, -1)
    )

    def extract_segment(sentinel: str, other_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(context, sentinel, -1), other_sentinel, 1
        )

    restored = concat(
        extract_segment(markers.prefix, markers.suffix),
        middle,
        extract_segment(markers.suffix, markers.prefix),
    )
    return F.when(F.col("form") == "plain", F.col("output")).otherwise(restored)
