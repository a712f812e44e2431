"""Tests for the memory footprint of the per-worker index, using synthetic vectors."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from rainledger.llm.block_max import BlockMaxIndex
from rainledger.llm.toxicity import _KnnModel, _unit_weights


def packed(terms, counts):
    values = np.concatenate([np.diff(terms, prepend=0), counts]).astype("<i4")
    return len(terms).to_bytes(4) + zlib.compress(
        values.view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def test_index_uses_under_nine_bytes_per_entry_and_matches_precomputed_weights():
    rng = np.random.default_rng(0)
    factors = 0.1 + rng.random(1000)
    terms = np.sort([rng.choice(1000, 300, replace=False) for _ in range(1500)])
    counts = rng.integers(1, 400, terms.shape)
    weights = np.array(
        [_unit_weights(*vector, factors) for vector in zip(terms, counts, strict=True)]
    )
    reference_index = BlockMaxIndex(
        np.repeat(np.arange(1500), 300),
        terms.ravel(),
        weights.astype(np.float32).ravel(),
    )
    model = _KnnModel(
        pa.array(list(map(packed, terms, counts))), factors, factors, factors > 1
    )

    tracemalloc.start()
    try:
        index = model.index
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 9 * terms.size
    for query in zip(terms[::100], weights[::100], strict=True):
        assert np.array_equal(
            index.nearest(*query, 15), reference_index.nearest(*query, 15)
        )
