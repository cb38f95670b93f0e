"""Small test corpora. All texts, labels and credentials are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.frames import create_literal_table

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

SYLLABLES = ["ka", "lo", "mi", "né", "pu", "ra", "so", "tü", "ve", "zi", "dan", "gor"]


def generate_text(seed, n_words):
    """Generate random pseudo-words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, n_edits=1):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


PASSAGE = generate_text("passage", 60)

# Document ids in this list are unique.
EDGE_CASE_TEXTS = [
    (7, None),
    (3, ""),
    (-5, " \t\n\x0b\x0c\r "),
    (2**62, "one"),
    (11, "ONE"),
    (12, "Émile İstanbul ẞ 🎁\x00\x1c   日本語。\r\n\r\n it's  3.5%,  end. "),
    (13, "a " * 200),
    (14, "x" * 20_000),
    (15, generate_text("long", 70_000)),
    (16, f"{generate_text(1, 40)} {PASSAGE}\n{generate_text(2, 20)}"),
    (17, f"{PASSAGE}\n{generate_text(2, 20)}\n\n{generate_text(2, 20)}"),
    (18, f"{PASSAGE}\n{generate_text(2, 20)}\n\n{generate_text(2, 20)}"),
    (19, "🎁 password = 'hunter2hunter2' <|endoftext|> " + "0a" * 16),
]

EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    (None, None),
    (None, f"token: 0123456789 {PASSAGE}"),
    (20, generate_text(3, 50)),
    (20, generate_text(3, 50)),
    (21, generate_text(4, 50)),
    (21, f"{generate_text(5, 50)} {PASSAGE}"),
]


def make_docs_df(spark, docs):
    return create_literal_table(spark, docs, "doc_id BIGINT, text STRING").coalesce(2)


def write_corpus(folder, docs=(), labels=(), benchmark=()):
    documents = [(doc_id, text, None, text and len(text) or 0) for doc_id, text in docs]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def read_pairs(data_dir, name):
    """Read the first two columns of a table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist(), strict=True))


def assert_rows(result, expected):
    """Assert that the leading columns of ``result`` match ``expected``, ignoring row order."""
    n_columns = len(expected[0])
    assert Counter(tuple(row[:n_columns]) for row in result.collect()) == Counter(
        expected
    )
