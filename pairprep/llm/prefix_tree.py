"""Per-task Jaccard similarity join: traverse a trie of ordered sets.

Each set is a list of weighted tokens in the corpus-wide order. Its ``size`` may exceed the sum of
the weights, because shingles unique to that set are omitted from the list.
"""

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa

from pairprep.llm import arrays


class _TileSets:
    """Index of one tile's sets, with tokens renumbered from 0 in the corpus-wide order."""

    def __init__(self, tile: pa.Table):
        tokens = tile["tokens"].combine_chunks()
        doc_freq, token, weight = (
            col.to_numpy() for col in tokens.flatten().flatten()[:3]
        )
        self._offsets = arrays.counts_to_offsets(tokens.value_lengths().to_numpy())
        set_ids = arrays.row_indices(self._offsets)

        order = np.lexsort((token, doc_freq))
        is_new_token = arrays.run_starts(token[order])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(is_new_token) - 1
        self._postings = np.append(np.flatnonzero(is_new_token), len(order))
        self._posted_owner = set_ids[order]
        self._posted_weight = weight[order]
        self._keys = (set_ids << 32) + rank
        self._weight_before = arrays.counts_to_offsets(weight)

        self.size = tile["size"].to_numpy()
        self.paths = np.split(rank, self._offsets[1:-1])

    def weight_from(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        """Return each set's suffix weight: the total weight of tokens at or after ``token``."""
        starts = np.searchsorted(self._keys, (set_ids << 32) + token)
        return (
            self._weight_before[self._offsets[set_ids + 1]]
            - self._weight_before[starts]
        )

    def overlap(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the total weight of each set's intersection with ``tokens``."""
        starts = self._postings[tokens]
        idx = arrays.ranges(starts, self._postings[tokens + 1] - starts)
        sums = np.bincount(
            self._posted_owner[idx], self._posted_weight[idx], len(self.size)
        )
        return sums[set_ids].astype(np.int64)


@dataclass
class _Node:
    """A node of a path-compressed trie.

    ``below`` holds the sets in its subtree, ``edge`` the token run they share, and ``ending`` the
    sets that terminate at this node.
    """

    below: np.ndarray
    edge: np.ndarray
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


def _build_trie(paths: list[np.ndarray], set_ids: list[int]) -> list[_Node]:
    """Build a path-compressed trie of the given sets and return its top-level nodes."""
    top_nodes: list[_Node] = []
    stack = [
        (top_nodes, sorted(set_ids, key=lambda i: paths[i].astype(">u4").tobytes()), 0)
    ]
    while stack:
        siblings, members, depth = stack.pop()
        for _, branch in groupby(members, key=lambda i: paths[i][depth]):
            subtree_ids = list(branch)
            first = paths[subtree_ids[0]]
            last = paths[subtree_ids[-1]]
            min_length = min(len(first), len(last))
            mismatches = np.flatnonzero(
                first[depth:min_length] != last[depth:min_length]
            )
            end = depth + mismatches[0] if len(mismatches) else min_length
            terminal_ids = [i for i in subtree_ids if len(paths[i]) == end]
            siblings.append(
                _Node(np.array(subtree_ids), first[depth:end], terminal_ids)
            )
            stack.append((siblings[-1].children, subtree_ids[len(terminal_ids) :], end))
    return top_nodes


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the tile's ``probing`` sets with its ``stored`` sets and return edges between labels.

    All probes traverse the trie together, so overlap with a shared prefix is computed once for the
    whole subtree. A probe is pruned from a subtree if fully matching the shorter remaining suffix
    would not reach the threshold, or if it is already connected to every set there. The result is a
    spanning forest: at most one ``(label, root)`` row per set, however many pairs are similar.
    """
    sets = _TileSets(tile)
    encoded_labels = tile["label"].combine_chunks().dictionary_encode()
    labels = encoded_labels.indices.to_numpy().copy()

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    stored, probes = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("stored", "probing")
    )
    top_nodes = _build_trie(sets.paths, stored.tolist())
    stack = [(node, probes, np.zeros(len(probes), np.int64)) for node in top_nodes]
    while stack:
        node, probes, overlap = stack.pop()
        max_suffix_weight = sets.weight_from(node.below, node.edge[0]).max()
        max_overlap = overlap + np.minimum(
            sets.weight_from(probes, node.edge[0]), max_suffix_weight
        )
        is_candidate = meets_threshold(
            max_overlap, sets.size[probes] + sets.size[node.below].min()
        )
        if np.ptp(labels[node.below]) == 0:
            is_candidate &= labels[probes] != labels[node.below[0]]
        if not is_candidate.any():
            continue
        probes = probes[is_candidate]
        overlap = overlap[is_candidate] + sets.overlap(probes, node.edge)
        for set_id in node.ending:
            matches = probes[
                meets_threshold(overlap, sets.size[probes] + sets.size[set_id])
            ]
            labels[np.isin(labels, labels[matches])] = labels[set_id]
        stack.extend((child, probes, overlap) for child in node.children)

    input_labels = tile["label"].to_pylist()
    roots: dict = {}
    for input_label, label in sorted(zip(input_labels, labels.tolist())):
        roots.setdefault(label, input_label)
    root = pa.array(
        [roots[label] for label in labels.tolist()], encoded_labels.dictionary.type
    )
    return pa.table({"label": tile["label"], "root": root})
