"""Small test corpora. All words and texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "id variant row key hash words window spans cut group vector block canonical maybe tie _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "\0\0\0",
    "日本語 のテキスト 😀",
    "ÀÉÎ İ ΣΑΣ ǅ\xa0é",
    "12 + 34",
    "a" * 3000,
]


def prose(seed, words=80, letters="etaoinshrdlu"):
    """Generate sentences of random words, some drawn from a small high-frequency vocabulary."""
    rng = random.Random(seed)
    vocab_rng = random.Random(letters)
    frequent_words = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 4)))
        for _ in range(30)
    ]

    def generate_word():
        word = (
            rng.choice(frequent_words)
            if rng.random() < 0.4
            else "".join(rng.choices(letters, k=rng.randint(3, 9)))
        )
        return word + rng.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(words))


def documents(spark, rows, **extra_columns):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts using their index as the ID."""
    ids, texts = (
        zip(
            *(row if isinstance(row, tuple) else (k, row) for k, row in enumerate(rows))
        )
        if rows
        else ((), ())
    )
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'own {name}' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]),
    )


def assert_input_columns_preserved(rows):
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )


def to_multiset(rows, *columns):
    """Return the selected columns as a multiset of tuples, ignoring row order but counting duplicates."""
    return Counter(tuple(row[name] for name in columns) for row in rows)
