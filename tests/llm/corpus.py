"""Small synthetic corpora for the tests."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

from tagtide.llm.arrays import Texts
from tests.helpers import make_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "shard",
    "bucket",
    "records",
    "kept",
    "spans",
    "n_bytes",
    "n_tokens",
    "digest",
    "index",
    "fingerprint",
    "component_id",
    "count",
    "term",
    "segment",
    "n_words",
    "quality",
    "statistics",
    "secrets",
    "tokens",
    "fold",
    "toxic",
    "stays",
    "row",
    "dropped_id",
    "placement",
    "placement_lane",
    "part",
    "key",
    "offset",
    "_hash",
)


def generate_text(seed, n_words):
    """Generate deterministic text from words of two to five syllables, with occasional line breaks."""
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "tu",
        "ren",
        "sa",
        "vo",
        "né",
        "di",
        "ber",
        "ul",
        "fa",
        "gro",
        "zi",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 15 + [".\n"]) for word in words).strip()


def make_edge_case_rows():
    """Build rows with null, blank, long, non-ASCII and repeated text, plus a duplicate row, duplicate ID and null ID."""
    shared_text = generate_text("shared", 60)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "Two WORDS",
        shared_text,
        shared_text,
        f"{generate_text(1, 30)} {shared_text[40:300]} {generate_text(2, 30)}",
        "ÄÖÜ İstanbul ſK 日本語のテキスト 👩‍👩‍👧 é     \x85 \x1c \x00 it's  I'LL <|endoftext|>\n\n"
        * 3,
        "z" * 40_000,
        "ab " * 9_000,
        " " * 20_000 + "x",
        generate_text(3, 30_000),
    ]
    rows = list(enumerate(texts, -2))
    return [
        *rows,
        (40, generate_text(4, 70)),
        (40, generate_text(4, 70)),
        (40, generate_text(5, 70)),
        (None, shared_text),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def make_texts(strings):
    return Texts.of(pa.array(strings, pa.string()))


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_df_rows_equal(df, expected_rows):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual = Counter(_to_hashable(df.collect()))
    expected = Counter(_to_hashable(list(expected_rows)))
    assert not actual - expected, f"unexpected: {str(list(actual - expected))[:500]}"
    assert not expected - actual, f"missing: {str(list(expected - actual))[:500]}"
