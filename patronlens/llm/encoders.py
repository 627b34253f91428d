"""Public tokenizers for use in Spark tasks. Vocabulary files are read once and broadcast."""

import base64
import json
import os
import re
import string
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_VOCABULARY_BYTES = 64 << 20
MAX_CACHE_BYTES = 48 << 20
WORD_BATCH_SIZE = 128

# Pre-tokenization regex for byte-level BPE. Long whitespace runs are matched in fixed-size chunks,
# which produces the same splits and keeps the regex engine's stack small.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{512}(?=\s\s))*\s+(?!\S)|\s+"
)

# Normalizer and pre-tokenizer settings that identify a definition as word-level BPE.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_END_OF_WORD_SUFFIX = "</w>"
# Latin-1 letters, whose category and case mapping are stable across Unicode versions.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTERS_ONLY_PATTERN = f"^[{_LETTERS}]+$"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker[T](
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a file and return a getter that caches ``factory(contents)`` per Python worker."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    # Workers reuse their copy of a broadcast value across tasks, so it can serve as a cache.
    broadcast = spark.sparkContext.broadcast(
        {"source": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> T:
        if "encoder" not in broadcast.value:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = factory(broadcast.value["source"])
        return broadcast.value["encoder"]

    return get_encoder


def ids_by_definition(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a token ID encoder from a ``tokenizers`` JSON definition. It adds no special tokens."""
    tokenizer = _load_whole_text_tokenizer(definition)
    if _is_word_level(json.loads(definition)):
        return CachingWordEncoder(tokenizer).encode
    return lambda texts: _encode_in_batches(tokenizer, texts.to_pylist(), at_once=1)


class CachingWordEncoder:
    """Encodes each distinct word once and stores the result in a size-bounded cache.

    For word-level BPE this produces identical IDs several times faster, because the tokenizer is
    case-insensitive and no token spans whitespace or a letter-to-punctuation boundary.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = token.endswith(_END_OF_WORD_SUFFIX)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without truncation."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        return _concat_adjacent_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, looking up alphabetic stems and their trailing punctuation separately."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_alphabetic = pc.match_substring_regex(stems, _LETTERS_ONLY_PATTERN)
        prefixes = pc.if_else(is_alphabetic, pc.utf8_lower(stems), words)
        suffixes = pc.if_else(is_alphabetic, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([prefixes, suffixes]).dictionary_encode()
        cache_indices = (
            self._entries(parts.dictionary)[parts.indices.to_numpy()]
            .reshape(2, -1)
            .T.ravel()
        )
        return _concat_adjacent_lists(
            self._ids.take(cache_indices), np.arange(0, len(cache_indices) + 1, 2)
        )

    def _entries(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``parts``, encoding and caching misses."""
        if self._parts.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        part_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_stem = np.array(
            pc.match_substring_regex(parts.take(misses), _LETTERS_ONLY_PATTERN)
        )
        cache_indices[np.append(misses[is_stem], misses[~is_stem])] = len(
            self._parts
        ) + np.arange(len(misses))
        stems = parts.take(misses[is_stem])
        non_stems = parts.take(misses[~is_stem])
        non_stem_ids = _encode_in_batches(
            self._tokenizer, non_stems.to_pylist(), WORD_BATCH_SIZE
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_stems(stems), non_stem_ids]
        )
        self._parts = pa.concat_arrays([self._parts, stems, non_stems])
        return cache_indices

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode each batch of stems as a single text, then split the IDs at end-of-word tokens."""
        texts = map(
            " ".join, batched(stems.to_numpy(zero_copy_only=False), WORD_BATCH_SIZE)
        )
        ids = _encode_in_batches(self._tokenizer, texts, at_once=1).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


# Maps a full text to its tokens' start and exclusive end offsets, in code points.
SpanEncoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


def spans_by_ranks(ranks_file: str, pattern: str = BYTE_BPE_PATTERN) -> SpanEncoder:
    """Build a span encoder from ``tiktoken`` ranks. Tokens that split a character all span it."""
    entries = map(str.split, ranks_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        sizes = token_byte_lengths[
            encoding.encode_to_numpy(text, disallowed_special=())
        ]
        ends = np.cumsum(sizes)
        if text.isascii():
            return ends - sizes, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - sizes] - 1, cumulative_chars[ends - 1]

    return encode_spans


def spans_by_definition(definition: str) -> SpanEncoder:
    """Build a span encoder from a ``tokenizers`` JSON definition, using the tokenizer's offsets."""
    tokenizer = _load_whole_text_tokenizer(definition)
    tokenizer.encode_special_tokens = True

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)

    return encode_spans


def _load_whole_text_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_in_batches(
    tokenizer: Tokenizer, texts: Iterable[str], at_once: int
) -> pa.ListArray:
    chunks = [pa.array([], _TOKEN_IDS_TYPE)]
    for batch in batched(texts, at_once):
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(chunks)


def _concat_adjacent_lists(
    lists: pa.ListArray, bounds: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _is_word_level(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_SPLITS
        and definition["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )
