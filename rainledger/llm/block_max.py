"""Exact cosine nearest-neighbour search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np

# Bounds are summed in a different order than the cosines, so rounding may leave them lower by this fraction.
_ROUNDING_TOLERANCE = 1e-5


class SparseVectors(Protocol):
    """Sparse vectors in CSR layout, with one row per example and the row offsets in ``edges``."""

    edges: np.ndarray

    def terms(self, entries: np.ndarray | slice) -> np.ndarray:
        """Return the term id of each given entry."""

    def weights(self, entries: np.ndarray, example_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each entry, given the id of the example it belongs to."""


@dataclass
class _PrecomputedVectors:
    edges: np.ndarray
    all_terms: np.ndarray
    all_weights: np.ndarray

    def terms(self, entries: np.ndarray | slice) -> np.ndarray:
        return self.all_terms[entries]

    def weights(self, entries: np.ndarray, example_ids: np.ndarray) -> np.ndarray:
        return self.all_weights[entries]


class BlockMaxIndex:
    """Posting lists split into segments at shared block boundaries, with the maximum weight of each segment.

    The segment maxima of a query's terms give an upper bound on the cosine of every example in a block.
    Blocks are scored by descending bound until no remaining block can reach the k-th best score.

    Low-weight terms with long posting lists make a bounded contribution to any cosine, so their lists are
    scanned only if that could add a candidate. The remaining candidates are then scored on all terms.
    """

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 1024,
    ):
        """Index parallel posting arrays sorted by example. Each example's weights must be positive with unit norm."""
        num_examples = int(example_ids.max(initial=0)) + 1
        offsets = np.append(
            np.searchsorted(
                example_ids, np.arange(num_examples, dtype=example_ids.dtype)
            ),
            len(terms),
        )
        self._build(_PrecomputedVectors(offsets, terms, weights), block_size)

    @classmethod
    def of(cls, vectors: SparseVectors, block_size: int = 1024) -> Self:
        """Build an index over any ``SparseVectors`` implementation without copying the vectors."""
        index = cls.__new__(cls)
        index._build(vectors, block_size)
        return index

    def _build(self, vectors: SparseVectors, block_size: int) -> None:
        self._vectors, self._edges, self._block_size = (
            vectors,
            vectors.edges,
            block_size,
        )
        num_examples = len(self._edges) - 1
        num_postings = self._edges[-1]
        block_offsets = [*self._edges[:-1:block_size], num_postings]
        blocks = list(map(slice, block_offsets, block_offsets[1:]))

        self._query = np.zeros(
            max(
                (int(vectors.terms(block).max(initial=0)) for block in blocks),
                default=0,
            )
            + 1
        )
        offset_dtype = np.int32 if num_postings < 2**31 else np.int64
        counts = np.zeros((2, len(self._query) + 1), offset_dtype)
        for block in blocks:
            block_terms, lengths = np.unique(vectors.terms(block), return_counts=True)
            counts[0, block_terms + 1] += lengths
            counts[1, block_terms + 1] += 1
        next_posting, next_segment = np.cumsum(counts, axis=1, out=counts)

        # Filling arrays of compact dtypes block by block keeps peak memory close to the final index size.
        weight_dtype = vectors.weights(self._edges[:0], self._edges[:0]).dtype
        self._term_edges = next_segment.astype(offset_dtype)
        self._examples = np.empty(num_postings, np.min_scalar_type(num_examples))
        self._places = np.empty(
            num_postings, np.min_scalar_type(np.diff(self._edges).max(initial=0))
        )
        self._piece_edges = np.full(next_segment[-1] + 1, num_postings, offset_dtype)
        self._piece_maxima = np.empty(next_segment[-1], weight_dtype)
        self._term_maxima = np.zeros(len(self._query), weight_dtype)
        for start, block in zip(
            range(0, num_examples, block_size), blocks, strict=True
        ):
            terms = vectors.terms(block)
            row_lengths = np.diff(self._edges[start : start + block_size + 1])
            order = np.argsort(terms, kind="stable")
            entries = block.start + order
            example_ids = np.repeat(start + np.arange(len(row_lengths)), row_lengths)[
                order
            ]
            block_terms, term_starts, lengths = np.unique(
                terms[order], return_index=True, return_counts=True
            )
            postings = _concat_ranges(
                next_posting[block_terms], next_posting[block_terms] + lengths
            )
            self._examples[postings], self._places[postings] = (
                example_ids,
                entries - self._edges[example_ids],
            )
            self._piece_edges[next_segment[block_terms]] = next_posting[block_terms]
            self._piece_maxima[next_segment[block_terms]] = np.maximum.reduceat(
                vectors.weights(entries, example_ids), term_starts
            )
            next_posting[block_terms] += lengths
            self._term_maxima[block_terms] = np.maximum(
                self._term_maxima[block_terms],
                self._piece_maxima[next_segment[block_terms]],
            )
            next_segment[block_terms] += 1

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosines of the top ``k`` examples with positive cosine, best first. Lower ids win ties."""
        in_vocabulary = terms < len(self._query)
        terms = terms[in_vocabulary]
        weights = weights[in_vocabulary]
        candidates = self._candidates(terms, weights, k)
        starts = self._edges[candidates]
        ends = self._edges[candidates + 1]
        entries = _concat_ranges(starts, ends)
        self._query[terms] = weights
        query_weights = self._query.take(self._vectors.terms(entries))
        self._query[terms] = 0
        matches = np.flatnonzero(query_weights != 0)
        candidate_indices = np.repeat(np.arange(len(candidates)), ends - starts)[
            matches
        ]
        products = query_weights[matches] * self._vectors.weights(
            entries[matches], candidates[candidate_indices]
        )
        cosines = np.bincount(candidate_indices, products, len(candidates))
        top_k = np.lexsort((candidates, -cosines))[:k]
        return candidates[top_k], cosines[top_k]

    def _candidates(self, terms: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return a superset of the ``k`` nearest examples, scanning more posting lists until that is guaranteed."""
        starts = self._term_edges[terms]
        ends = self._term_edges[terms + 1]
        lengths = self._piece_edges[ends] - self._piece_edges[starts]
        order = np.argsort(lengths / weights**2)
        cumulative_postings = np.cumsum(lengths[order])
        scan_budget = 2 * self._block_size
        while True:
            cutoff = np.searchsorted(cumulative_postings, scan_budget, "right")
            scanned, skipped = order[:cutoff], order[cutoff:]
            skipped_weights = weights[skipped]
            residual_bound = min(
                np.sqrt(skipped_weights @ skipped_weights),
                (skipped_weights * self._term_maxima[terms[skipped]]).sum(),
            )
            query_weights = np.repeat(weights[scanned], ends[scanned] - starts[scanned])
            candidates, threshold = self._contenders(
                _concat_ranges(starts[scanned], ends[scanned]),
                query_weights,
                residual_bound,
                k,
            )
            # Any positive threshold would be correct. The margin limits how many candidates need full scoring.
            if threshold > residual_bound or not len(skipped):
                return candidates
            scan_budget = max(4 * scan_budget, cumulative_postings[cutoff])

    def _contenders(
        self,
        segments: np.ndarray,
        query_weights: np.ndarray,
        residual_bound: float,
        k: int,
    ) -> tuple[np.ndarray, float]:
        """Return examples within ``residual_bound`` of the k-th best score on these segments, and that threshold."""
        starts = self._piece_edges[segments]
        ends = self._piece_edges[segments + 1]
        blocks = self._examples[starts].astype(np.int64) // self._block_size
        bounds = np.bincount(blocks, query_weights * self._piece_maxima[segments])
        pending_blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        candidates = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        batch_size = (
            4 if (ends - starts).sum() > 4 * self._block_size else len(pending_blocks)
        )
        while len(pending_blocks) and bounds[pending_blocks[0]] >= threshold:
            block_mask = np.zeros(len(bounds), bool)
            block_mask[pending_blocks[:batch_size]] = True
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            segment_mask = block_mask[blocks]
            batch_ids, batch_scores = self._score(
                starts[segment_mask], ends[segment_mask], query_weights[segment_mask]
            )
            candidates = np.concatenate([candidates, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            if len(candidates) >= k:
                threshold = (
                    np.partition(scores, -k)[-k] * (1 - _ROUNDING_TOLERANCE)
                    - residual_bound
                )
        return candidates[scores >= threshold], threshold

    def _score(
        self, starts: np.ndarray, ends: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = _concat_ranges(starts, ends)
        example_ids = self._examples[postings].astype(np.int64)
        weights = self._vectors.weights(
            self._edges[example_ids] + self._places[postings], example_ids
        )
        unique_ids, inverse = np.unique(example_ids, return_inverse=True)
        return unique_ids, np.bincount(
            inverse, np.repeat(query_weights, ends - starts) * weights
        )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
