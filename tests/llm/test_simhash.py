"""Test SimHash fingerprints against a reference, and the trie join against all-pairs comparison."""

import random
import string

import numpy as np
import pytest
import xxhash

from patronlens.llm import hamming_trie
from patronlens.llm.queries import read_table, simhash_groups
from patronlens.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from patronlens.operators import joins
from patronlens.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    generate_text,
    with_colliding_columns,
    split_words,
)


def fingerprint_of(text):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(ascii_lower))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(fingerprints, distance=4):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= distance
    labels = np.arange(len(bits))
    while (
        (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_boundary_fingerprints(distance, count=1500):
    """Generate fingerprints just within or just beyond the Hamming distance of an earlier one."""
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(
            range(64), rng.choice([0, distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    return fingerprints


def collect_component_ids(spark, fingerprints, distance, **options):
    signed_rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    df = create_local_df(spark, signed_rows, "doc_id bigint, fingerprint bigint")
    return [
        row.component_id
        for row in in_order(cluster_fingerprints(df, distance, **options))
    ]


@pytest.mark.parametrize("distance", [0, 4, 6])
def test_trie_join_matches_brute_force_components(spark, distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_AT_ONCE", 200)
    fingerprints = generate_boundary_fingerprints(distance)
    assert collect_component_ids(
        spark, fingerprints, distance
    ) == compute_reference_components(fingerprints, distance)


def test_splitting_oversized_nodes_preserves_components(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(hamming_trie, "BITS_PER_STEP", 16)
    fingerprints = generate_boundary_fingerprints(4)
    assert collect_component_ids(
        spark, fingerprints, 4, max_node_keys=5
    ) == compute_reference_components(fingerprints)


def test_dense_cluster_yields_spanning_edges_instead_of_all_pairs(spark):
    hypercube_df = spark.range(2048).selectExpr("id AS fingerprint")
    assert 2047 <= hamming_trie.find_spanning_edges(hypercube_df, 4).count() < 5 * 2048


def test_edge_case_and_long_texts_match_reference(spark):
    long_text = generate_text(0, 150_000, vocabulary=50)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  b\tC\nd",
        "a b c d e",
        long_text,
        f"{long_text} more",
    ]
    rows = in_order(
        near_duplicate_groups(with_colliding_columns(make_documents_df(spark, texts)))
    )
    expected = list(map(fingerprint_of, texts))
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == compute_reference_components(expected)
    assert rows[-1].component_id == rows[-2].doc_id


@pytest.mark.parametrize(
    "is_large, harmless_facts", [(False, 1), (True, 1), (True, 100)]
)
def test_keeps_one_document_per_duplicate_group(
    spark, monkeypatch, is_large, harmless_facts
):
    monkeypatch.setattr(joins, "HARMLESS_FACTS", harmless_facts)
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    texts = [first, first, f"{first} tail", second, second.upper(), third, None, ""]
    df = with_colliding_columns(
        make_documents_df(spark, texts, [4, 4, 9, 7, 2, None, 11, 12], [None] * 8)
    )
    deduped_df = drop_near_duplicates(df)
    rows = in_order(deduped_df)
    assert deduped_df.columns == df.columns
    assert [row.doc_id for row in rows] == [None, 2, 4, 11]
    assert_colliding_columns_preserved(rows)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_simhash_groups_on_sample_corpus(spark, data_dir):
    corpus = in_order(read_table(spark, data_dir, "documents"))
    fingerprints = [fingerprint_of(document.text) for document in corpus]
    expected = [
        (document.doc_id, f"{fingerprint:016x}", corpus[root].doc_id)
        for document, fingerprint, root in zip(
            corpus, fingerprints, compute_reference_components(fingerprints)
        )
    ]
    assert list(map(tuple, in_order(simhash_groups(spark, data_dir)))) == expected
