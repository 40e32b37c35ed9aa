"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "th er an in ed ing st ou re on at en the and of".split(),
    "bb": "kü zö pf sch ung ach ei ber lich ge zu ver".split(),
    "cc": "ция ост про ени ова при ско ный ра ли то".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "12345 !!! ...",
    "  lead and  trail   \n\n\nnext,line.\r\nIt's WE'LL isn't\n",
    "nul\0byte \x1c\x1f\x85 no\xa0 break  wide　 x   y",
    "ÉCOLE école é ́ İstanbul ΟΔΟΣ ΟΔΟΣ. ǅ ß ﬁ",
    "日本語のテキスト。한국어 \U0001f9ed\U0001f469‍\U0001f4bb � ▁ marked▁▁ word",
    "<|endoftext|> a  <|startoftext|>b <s> </s> <unk> <0x41>",
    "a" + " " * 77 + "b" + "=" * 131,
    "z" * 3001,
]


def prose(seed, n_words, lang="aa"):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [
        dict(
            zip(["doc_id", "text", "lang"], row),
            source="test",
            n_chars=len(row[1] or ""),
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(n_partitions)


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples, sorted so that their order does not depend on the query plan."""
    return sort_rows(
        tuple(row[name] for name in columns or df.columns)
        for row in df.toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
