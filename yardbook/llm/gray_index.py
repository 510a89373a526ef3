"""A hierarchical index for Hamming-distance search over 64-bit fingerprints.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbors in Gray order share many bits, so each node of a tree over that order
stores, as a mask and a pattern, the bits common to all its leaves that no ancestor already stores.
A search accumulates differing bits as it descends and prunes a node once they exceed a threshold.

The threshold is tightened using the ring principle of Qin and Xiao, "Pigeonring" (2018). Split the bits
into d + 1 blocks on a ring. Starting from some block, two fingerprints within distance d have at most
j - 1 differences in the first j blocks, for every j. Each rotation of the ring therefore has its own
index, which allows no differences in its leading block, one in the first two, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FAN_OUT = 4

# Maximum number of (query, node) pairs that a search expands at once.
_FRONTIER_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Rotation:
    """A rotation of the ring of blocks that puts block `number` first."""

    max_distance: int
    number: int

    @property
    def shift(self) -> int:
        """The number of bits by which fingerprints are rotated to the left."""
        return 64 * self.number // (self.max_distance + 1)

    def width(self, n_blocks: int) -> int:
        """Return the number of bits in the first `n_blocks` blocks."""
        return 64 * (self.number + n_blocks) // (self.max_distance + 1) - self.shift

    def tolerated(self, diff_masks: np.ndarray) -> np.ndarray:
        """Return the indices of the difference masks that are within the threshold for every prefix of blocks."""
        within_threshold = np.ones(len(diff_masks), bool)
        for threshold in range(self.max_distance + 1):
            within_threshold &= (
                np.bitwise_count(diff_masks >> (64 - self.width(threshold + 1)))
                <= threshold
            )
        return np.flatnonzero(within_threshold)

    def undo(self, rotated: np.ndarray) -> np.ndarray:
        return rotated >> self.shift | rotated << (-self.shift % 64)


class GrayIndex:
    """A tree index over distinct unsigned fingerprints sorted by Gray rank. Level 0 is the root."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.patterns = _aggregate_levels(np.bitwise_and, fingerprints)
        common_masks = [
            ~(all_set ^ any_set)
            for all_set, any_set in zip(
                self.patterns, _aggregate_levels(np.bitwise_or, fingerprints)
            )
        ]
        self.masks = common_masks[:1] + [
            child & ~np.repeat(parent, FAN_OUT)[: len(child)]
            for parent, child in zip(common_masks, common_masks[1:])
        ]

    def spanning_links(
        self, rotation: Rotation, queries: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edges with the same connected components as the matches of `queries`. Defaults to a self-join.

        There are fewer edges than fingerprints. Nodes whose leaves are all already in the query's
        component are skipped, so a dense cluster costs far less than enumerating its matches.
        """
        n_indexed = len(self.fingerprints)
        all_fingerprints = (
            self.fingerprints
            if queries is None
            else np.concatenate([self.fingerprints, queries])
        )
        all_query_ids = np.arange(
            0 if queries is None else n_indexed, len(all_fingerprints)
        )
        labels = np.arange(len(all_fingerprints))
        node_labels = _common_labels(labels[:n_indexed])

        stack = list(
            _chunk_frontier(
                0,
                all_query_ids,
                np.zeros_like(all_query_ids),
                np.zeros(len(all_query_ids), np.uint64),
            )
        )
        while stack:
            level, query_ids, node_ids, diff_masks = stack.pop()
            diff_masks = (
                diff_masks
                | (all_fingerprints[query_ids] ^ self.patterns[level][node_ids])
                & self.masks[level][node_ids]
            )
            candidates = rotation.tolerated(diff_masks)
            candidates = candidates[
                node_labels[level][node_ids[candidates]]
                != labels[query_ids[candidates]]
            ]
            if level + 1 < len(self.masks):
                children = (
                    node_ids[candidates, None] * FAN_OUT + np.arange(FAN_OUT)
                ).reshape(-1)
                in_bounds = children < len(self.masks[level + 1])
                parents = np.repeat(candidates, FAN_OUT)[in_bounds]
                stack.extend(
                    _chunk_frontier(
                        level + 1,
                        query_ids[parents],
                        children[in_bounds],
                        diff_masks[parents],
                    )
                )
            elif len(candidates):
                _union_sets(labels, query_ids[candidates], node_ids[candidates])
                node_labels = _common_labels(labels[:n_indexed])

        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        return all_fingerprints[non_roots], all_fingerprints[labels[non_roots]]


def _aggregate_levels(reducer: np.ufunc, leaves: np.ndarray) -> list[np.ndarray]:
    """Aggregate the leaves under each node, returning one array per level, root first."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(
            0, reducer.reduceat(levels[0], np.arange(0, len(levels[0]), FAN_OUT))
        )
    return levels


def _common_labels(labels: np.ndarray) -> list[np.ndarray]:
    """Return the label shared by all leaves of each node, or -1 if they differ."""
    return [
        np.where(low == high, low, -1)
        for low, high in zip(
            _aggregate_levels(np.minimum, labels), _aggregate_levels(np.maximum, labels)
        )
    ]


def _chunk_frontier(level: int, *columns: np.ndarray) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _FRONTIER_CHUNK_SIZE):
        yield level, *(
            column[start : start + _FRONTIER_CHUNK_SIZE] for column in columns
        )


def _union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (a, b) pair in place, labeling every member with the smallest index in its set."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels
