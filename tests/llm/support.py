"""Shared test helpers: small corpora, edge-case rows and reference implementations."""

import random
import re
import string

from pyspark.sql.functions import lit

from patronlens.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "no break here\x1c\x85 nul\x00inside",
    "😀 İstanbul ÉCOLE ΟΔΟΣ é J̌ 漢字 😀",
    "\n\nsame\nsame\n\n same\r\nsame",
]
# Names that the operators use for their temporary columns.
COLLIDING_COLUMNS = [
    *"_key _value _record _slice _unit _copies _document _numbers _stays _rows _row".split(),
    *"_bounds _right_0 _range _Age key count rank pool host lines id vector".split(),
    "with.dot",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=5000):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_generate_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_documents_df(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    rows = zip(ids, texts, sources or ["web"] * len(texts), strict=True)
    return create_local_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def with_colliding_columns(table):
    return table.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def in_order(table, key="doc_id"):
    return sorted(table.collect(), key=lambda row: (row[key] is not None, row[key]))


def _generate_word(word_id):
    rng = random.Random(word_id)
    consonants = [
        letter for letter in string.ascii_lowercase if letter not in "aeiouqxz"
    ]
    return "".join(
        rng.choice(consonants) + rng.choice("aeiou") for _ in range(2 + word_id % 3)
    )
