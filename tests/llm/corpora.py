"""Builders for small test corpora. All texts, including the corrupted and offensive ones, are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

from tripwright.llm.texts import Texts

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü ña".split()

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id text_hash others row key turn content size rank cut covered count _salt _cell _slice "
    "score lines spans kept_text matches contaminated n_words shard slot findings license a.b"
).split()


def prose(random, n_words):
    """Generate sentences of random synthetic words with occasional line breaks."""
    words = [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3)))
        for _ in range(n_words)
    ]
    separators = random.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(word + separator for word, separator in zip(words, separators)).strip(
            " ,.\n"
        )
        + "."
    )


def make_near_duplicate(random, text, n_edits):
    """Return a near-duplicate of the text with random words replaced or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[random.randrange(len(words))] = random.choice(
            ["", "".join(random.choices(SYLLABLES, k=2))]
        )
    return " ".join(words)


def make_edge_case_documents(long_doc_words=120_000):
    """Build rows covering null and duplicate IDs, null, blank and very long texts, duplicate rows and unusual characters."""
    random = Random(1)
    duplicate_text = prose(random, 90)
    null_id_text = prose(random, 90)
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "One Two",
        "one\ttwo",
        "\0 \0\0 \x1c\x85",
    ]
    texts += [
        "ÉCOLE école İ ẞ 日本語 😀 😀 <b>#1</b> 50% & $5",
        "line\nline\n\n \n \nline\r\nline",
    ]
    texts += ["a " * 700, "é" * 900, prose(random, long_doc_words)]
    rows = [(-i, text) for i, text in enumerate(texts, 1)]
    rows += [(-50, duplicate_text)] * 3 + [
        (-50, prose(random, 70)),
        (-51, None),
        (-51, None),
        (2**63 - 1, duplicate_text),
    ]
    return rows + [
        (None, null_id_text),
        (None, null_id_text + " more"),
        (None, prose(random, 40)),
        (None, None),
    ]


def table(spark, rows, names=("doc_id", "text"), value_type=pa.string()):
    columns = [
        pa.array([row[i] for row in rows], data_type)
        for i, data_type in enumerate([pa.int64(), value_type])
    ]
    return spark.createDataFrame(pa.table(columns, names=list(names)))


def documents(spark, rows):
    """Build a DataFrame of ``(doc_id, text)`` rows with each column in `CONFLICTING_COLUMNS` set to its own name."""
    return (
        table(spark, rows)
        .coalesce(3)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def make_labels_df(spark, rows):
    return table(spark, rows, ("doc_id", "label"), pa.int32())


def make_texts(strings):
    return Texts.of(pa.array(strings, pa.string()))


def assert_passed_through(row, *output_columns):
    """Assert that each column appears once and that conflicting columns the operator does not write are unchanged."""
    assert sorted(row.__fields__) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMNS, *output_columns}
    )
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in output_columns
    )
