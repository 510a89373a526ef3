from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    split_words,
)
from tests.support import bag, create_df, settings
from yardbook.llm import queries, simhash
from yardbook.llm.gray_index import GrayIndex, Rotation


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: np.ndarray, labels: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the minimum label in each fingerprint's connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def generate_fingerprints(max_distance: int) -> np.ndarray:
    """Generate random walks with steps at or just above the Hamming distance threshold, plus one dense cluster."""
    rng = np.random.default_rng(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    for fingerprint in rng.integers(0, 2**64, 120, np.uint64).tolist():
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.choice(
                    64, max_distance + rng.integers(2), False
                ).tolist()
            )
            fingerprints.append(fingerprint)
    fingerprints += [
        fingerprints[-1] ^ sum(1 << bit for bit in rng.choice(40, 4, False).tolist())
        for _ in range(500)
    ]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(("max_distance", "page_size"), [(4, 40), (7, 5000), (0, 100)])
def test_index_finds_connected_components_within_and_across_pages(
    spark, max_distance, page_size
):
    fingerprints = generate_fingerprints(max_distance)
    signed = fingerprints.view(np.int64)
    with settings(spark, SMALL_BATCH_CONF if page_size < 100 else {}):
        fingerprints_df = create_df(spark, "fingerprint long", zip(signed.tolist()))
        components = dict(
            simhash.group_fingerprints(
                fingerprints_df, max_distance, page_size
            ).collect()
        )
    assert [
        components.get(fingerprint, fingerprint) for fingerprint in signed.tolist()
    ] == brute_force_components(fingerprints, signed, max_distance).tolist()


def test_search_visits_few_nodes(monkeypatch):
    ranks = np.sort(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    visit_counts = []
    original_tolerated = Rotation.tolerated
    monkeypatch.setattr(
        Rotation,
        "tolerated",
        lambda self, bits: visit_counts.append(len(bits))
        or original_tolerated(self, bits),
    )
    GrayIndex(ranks ^ ranks >> 1).spanning_links(Rotation(4, 0))
    assert sum(visit_counts) < 100 * len(ranks)


def test_keeps_one_document_per_component_for_edge_cases_and_near_duplicates(spark):
    original = generate_prose(20, 3000)
    rows = [*EDGE_CASE_ROWS, (71, original), (70, original.upper() + " appended")]
    docs_df = create_documents_df(spark, rows)
    results = simhash.find_near_duplicates(docs_df).collect()
    assert bag((row.doc_id, row.fingerprint % 2**64) for row in results) == bag(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    expected_duplicates = [
        (2, 1),
        (3, 1),
        (4, 1),
        (None, 1),
        (None, -(2**63)),
        (2**63 - 2, -(2**63)),
        (71, 70),
    ]
    assert bag(
        (row.doc_id, row.component_id) for row in results if not row.kept
    ) == bag(expected_duplicates)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -(2**63),
        1,
        *range(5, 13),
        50,
        51,
        51,
        70,
    ]
    assert simhash.drop_near_duplicates(create_documents_df(spark)).count() == 0


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    doc_ids = [doc["doc_id"] for doc in sample_docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in sample_docs]
    components = brute_force_components(
        np.array(fingerprints, np.uint64), np.array(doc_ids), 4
    ).tolist()
    assert bag(queries.near_copies(spark, sample_dir)) == bag(
        zip(doc_ids, map("{:016x}".format, fingerprints), components)
    )
