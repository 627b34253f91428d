"""Text quality filters based on the fraction of a text covered by repeated n-grams and lines.

The metrics follow Rae et al. (2021). Each text is evaluated independently, so there is no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronlens.llm.batches import Columns, apply_text_udf, split_words
from patronlens.llm.columns import WORD_PATTERN, null_to_empty, with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"
# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text. Shares are fractions of the characters in its words.

    Attributes:
        min_words: Minimum word count required by the base rule.
        max_repeat_percent: Maximum percentage of words in repeated windows allowed by the base
            rule.
        repeat_window: Window size in words. A window is repeated if it occurs at least twice.
        duplicate_ngrams: Maximum share covered by repeated n-grams, keyed by n. First occurrences
            are included, and a character covered by several n-grams is counted once.
        top_ngram: Maximum share covered by the most frequent n-gram, keyed by n.
        top_occurrences: Minimum occurrences of that n-gram for ``top_ngram`` to apply.
        duplicate_lines: Maximum share in lines that duplicate an earlier line.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    duplicate_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.50, 6: 0.45, 8: 0.40, 10: 0.35}
    )
    top_ngram: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    top_occurrences: int = 3
    duplicate_lines: float = 0.20

    def limits(self) -> dict[str, float]:
        """Return the threshold for each share metric, keyed by column name."""
        return {
            "dup_line_share": self.duplicate_lines,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngram.items()},
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.duplicate_ngrams.items()
            },
        }


def measure_repetition(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add counts, shares (see ``RepetitionRules.limits``) and filter flags for each full text.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line that contain a word) and ``n_repeat_words``.
    ``base_failed`` is true if the base rule fails, and ``kept`` is true if the text passes the base
    rule and every threshold. Null or empty texts score zero on every metric and fail the length
    check. Duplicate rows get identical results.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [f"{name} bigint" for name in count_cols] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in rules.limits()]
    metrics = apply_text_udf(
        lambda texts: _evaluate_rules(texts, rules),
        ", ".join(fields),
        null_to_empty(text_col),
    )
    return with_struct_fields(documents, metrics)


def drop_repetitive(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``measure_repetition`` flags as ``kept``, with the input schema."""
    result = apply_text_udf(
        lambda texts: _evaluate_rules(texts, rules),
        "kept boolean",
        null_to_empty(text_col),
    )
    return documents.filter(result["kept"])


def _evaluate_rules(texts: pa.Array, rules: RepetitionRules) -> Columns:
    words, text_indices = split_words(texts)
    word_lengths = pc.utf8_length(words).to_numpy()

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    line_text_indices, line_chars = _find_repeated_lines(texts)
    metrics = {
        "n_words": sum_per_text(text_indices),
        "word_chars": sum_per_text(text_indices, word_lengths),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": sum_per_text(line_text_indices),
    }
    total_chars = np.maximum(metrics["word_chars"], 1)
    metrics["dup_line_share"] = (
        sum_per_text(line_text_indices, line_chars) / total_chars
    )

    def compute_coverage(starts: np.ndarray, n: int) -> np.ndarray:
        covered = _find_covered_words(starts, n, len(words))
        return sum_per_text(text_indices[covered], word_lengths[covered]) / total_chars

    max_n = max([rules.repeat_window, *rules.duplicate_ngrams, *rules.top_ngram])
    for n, starts, ngram_ids in _find_repeated_ngrams(words, text_indices, max_n):
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = sum_per_text(
                text_indices[_find_covered_words(starts, n, len(words))]
            )
        if n in rules.duplicate_ngrams:
            metrics[f"dup_{n}gram_share"] = compute_coverage(starts, n)
        if n in rules.top_ngram:
            is_top = _is_most_frequent(
                ngram_ids, text_indices[starts], rules.top_occurrences
            )
            metrics[f"top_{n}gram_share"] = compute_coverage(starts[is_top], n)

    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    metrics["base_failed"] = (metrics["n_words"] < rules.min_words) | is_repetitive
    within_limits = np.all(
        [metrics[name] <= limit for name, limit in rules.limits().items()], axis=0
    )
    return metrics | {"kept": within_limits & ~metrics["base_failed"]}


def _find_repeated_ngrams(
    words: pa.Array, text_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start positions and IDs of the n-grams repeated within their text.

    An n-gram's 64-bit rolling hash extends the hash of its first n - 1 words. An n-gram can only
    repeat if its prefix does, so most candidates are pruned in the first few iterations.
    """
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    word_hashes = _mix_hash_bits(
        text_indices.astype(np.uint64) << np.uint64(32) | word_ids
    )
    text_ends = np.cumsum(np.bincount(text_indices))[text_indices]
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_MULTIPLIER + word_hashes[starts + n - 1]
        _, ngram_ids, occurrences = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = occurrences[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _is_most_frequent(
    ngram_ids: np.ndarray, text_indices: np.ndarray, min_occurrences: int
) -> np.ndarray:
    """Flag the occurrences of each text's most frequent n-gram, breaking ties by position."""
    occurrences = np.bincount(ngram_ids)[ngram_ids]
    order = np.lexsort((-occurrences, text_indices))
    top_indices = order[np.diff(text_indices[order], prepend=-1) != 0]
    return np.isin(ngram_ids, ngram_ids[top_indices]) & (occurrences >= min_occurrences)


def _find_covered_words(starts: np.ndarray, n: int, num_words: int) -> np.ndarray:
    is_covered = np.zeros(num_words, bool)
    for offset in range(n):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word character count of each line seen earlier in its text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.array(pc.match_substring_regex(lines, WORD_PATTERN))
    is_duplicate[np.unique(text_indices << 32 | line_ids, return_index=True)[1]] = False
    words, line_indices = split_words(lines.filter(is_duplicate))
    return text_indices[is_duplicate], np.bincount(
        line_indices, pc.utf8_length(words).to_numpy(), is_duplicate.sum()
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(3):
        values = (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER + np.uint64(1)
    return values
