"""Test token-to-section attribution against a per-character reference lookup."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from patronlens.llm.encoders import vocabulary_path
from patronlens.llm.queries import read_table, sentence_tokens
from patronlens.llm.token_counts import count_tokens, concat_fields, sentence_spans
from patronlens.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    generate_text,
    with_colliding_columns,
)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def byte_level():
    """Load the Hugging Face equivalent of the tiktoken ranks file, with untrimmed offsets."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.post_processor = None
    return tokenizer


def compute_reference_counts(tokenizer, text, sections, rule):
    tokenizer.encode_special_tokens = True
    offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
    valid_spans = [
        (span[0], i, span[1])
        for i, span in enumerate(sections)
        if span and None not in [*span]
    ]
    section_by_pos = {
        pos: i
        for start, i, end in sorted(valid_spans, reverse=True)
        for pos in range(start, end)
    }
    counts, num_crossing = [0] * len(sections), 0
    for start, end in offsets:
        if char_sections := [
            section_by_pos[pos] for pos in range(start, end) if pos in section_by_pos
        ]:
            ((top_section, overlap),) = Counter(char_sections).most_common(1)
            counts[
                {
                    "most": top_section,
                    "first": char_sections[0],
                    "last": char_sections[-1],
                }[rule]
            ] += 1
            num_crossing += overlap < end - start
    return len(offsets), counts, num_crossing, len(offsets) - sum(counts)


def get_token_counts(row):
    return row.n_tokens, row.section_tokens, row.crossing_tokens, row.unassigned_tokens


@pytest.mark.parametrize(
    "name, rule",
    [
        (BPE_RANKS_FILE, "most"),
        (BPE_RANKS_FILE, "first"),
        (BPE_RANKS_FILE, "last"),
        ("word_bpe_49k.json", "most"),
    ],
)
def test_random_sections_of_edge_case_texts_match_reference(
    spark, byte_level, name, rule
):
    rng = random.Random(0)

    def generate_sections(count):
        starts = (rng.randint(0, 70) for _ in range(count))
        return [
            None,
            (None, 3),
            *((start, start + rng.randint(-1, 9)) for start in starts),
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 1500 + "x",
        *(generate_text(n, 9) for n in range(40)),
    ]
    rows = [(text, generate_sections(count)) for text in texts for count in (0, 3, 25)]
    rows += [("no sections", None)] * 2
    df = create_local_df(
        spark, rows, "text string, parts array<struct<start: int, end: int>>"
    )
    df = with_colliding_columns(df).withColumn("n_tokens", lit("old"))
    results = count_tokens(df, col("parts"), vocabulary_path(name), rule).collect()
    tokenizer = (
        byte_level
        if name == BPE_RANKS_FILE
        else Tokenizer.from_file(vocabulary_path(name))
    )
    assert len(results) == len(rows)
    assert_colliding_columns_preserved(results)
    for row in results:
        assert get_token_counts(row) == compute_reference_counts(
            tokenizer, row.text, row.parts or [], rule
        )


def test_concatenated_fields_are_tokenized_as_one_text(spark):
    df = create_local_df(
        spark, [("inter", None, "national")], "a string, b string, c string"
    )
    concatenated_df = concat_fields(df, ["a", "b", "c"], separator="")
    (row,) = count_tokens(
        concatenated_df, col("sections"), vocabulary_path(BPE_RANKS_FILE)
    ).collect()
    assert get_token_counts(row) == (1, [0, 0, 1], 1, 0)


def test_very_long_texts(spark):
    df = make_documents_df(spark, ["Go on. " * 100_000, " " * 1_200_000 + "x"])
    sentences_row, whitespace_row = in_order(
        count_tokens(df, sentence_spans(), vocabulary_path(BPE_RANKS_FILE))
    )
    assert sentences_row.section_tokens == [3] * 99_999 + [4]
    assert whitespace_row.section_tokens == [1_200_000]


def test_empty_input_and_unknown_rule(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        count_tokens(
            empty_df, sentence_spans(), vocabulary_path(BPE_RANKS_FILE)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count_tokens(
            empty_df, sentence_spans(), vocabulary_path(BPE_RANKS_FILE), "half"
        )


def test_sentence_tokens_on_sample_corpus(spark, small_dir, byte_level):
    corpus = in_order(read_table(spark, small_dir, "documents"))
    for row, document in zip(
        in_order(sentence_tokens(spark, small_dir)), corpus, strict=True
    ):
        assert (
            sum(row.sentence_tokens)
            == row.n_tokens
            == len(byte_level.encode(document.text))
        )
