"""Test repetition coverage metrics against a reference that counts n-grams as tuples."""

from collections import Counter

import pytest

from patronlens.llm.queries import read_table, repetition_report
from patronlens.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    generate_text,
    with_colliding_columns,
    split_words,
)


def compute_reference_metrics(text, rules=RepetitionRules()):
    words = split_words(text)
    word_chars = sum(map(len, words))

    def get_covered_positions(n, select_ngrams):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        selected = select_ngrams(Counter(ngrams))
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in selected
            for offset in range(n)
        }

    def select_duplicates(counts):
        return {ngram for ngram, count in counts.items() if count > 1}

    def select_top(counts):
        return {
            ngram
            for ngram, count in counts.most_common(1)
            if count >= rules.top_occurrences
        }

    def get_char_share(positions):
        return sum(len(words[i]) for i in positions) / max(word_chars, 1)

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    duplicate_lines = [
        line for line, count in line_counts.items() for _ in range(count - 1)
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(get_covered_positions(8, select_duplicates)),
        "dup_line_share": len("".join(split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"dup_{n}gram_share": get_char_share(
                get_covered_positions(n, select_duplicates)
            )
            for n in rules.duplicate_ngrams
        },
        **{
            f"top_{n}gram_share": get_char_share(get_covered_positions(n, select_top))
            for n in rules.top_ngram
        },
    }
    base_failed = len(words) < 20 or 100 * metrics["n_repeat_words"] > 30 * len(words)
    within_limits = all(
        metrics[name] <= limit for name, limit in rules.limits().items()
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def assert_metrics_match_reference(row, text):
    expected = compute_reference_metrics(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_edge_case_long_and_duplicate_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "<a> & 100% | $" * 5,
        generate_text(1, 200_000, vocabulary=9),
    ]
    texts += [
        generate_text(seed, 5 * seed, vocabulary=2 + seed % 7) for seed in range(40)
    ] * 2
    rows = measure_repetition(
        with_colliding_columns(make_documents_df(spark, texts, [None] * len(texts)))
    ).collect()
    assert len(rows) == len(texts)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        assert_metrics_match_reference(row, row.text)


def test_base_rule_allows_exactly_thirty_percent_repetition(spark):
    passage = generate_text(0, 15)
    texts = [
        f"{passage} {generate_text(1, filler_words)} {passage}"
        for filler_words in (70, 69)
    ]
    rows = in_order(measure_repetition(make_documents_df(spark, texts)))
    assert [(row.n_repeat_words, row.base_failed) for row in rows] == [
        (30, False),
        (30, True),
    ]


def test_short_repeats_fail_only_coverage_rules(spark):
    spam_text = " ".join(
        f"cheapest-flights online-today {generate_text(n, 2)}" for n in range(20)
    )
    df = with_colliding_columns(
        make_documents_df(spark, [generate_text(0, 80), spam_text, None])
    )
    df = df.withColumnRenamed("source", "kept")
    flags = [(row.base_failed, row.kept) for row in in_order(measure_repetition(df))]
    assert flags == [(False, True), (False, False), (True, False)]
    assert drop_repetitive(df).collect() == in_order(df)[:1]


def test_empty_input(spark):
    assert measure_repetition(make_documents_df(spark, [])).collect() == []


def test_repetition_report_on_sample_corpus(spark, small_dir):
    corpus = in_order(read_table(spark, small_dir, "documents"))
    for row, document in zip(
        in_order(repetition_report(spark, small_dir)), corpus, strict=True
    ):
        assert_metrics_match_reference(row, document.text)
