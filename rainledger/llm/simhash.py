"""Cluster near duplicates with SimHash, using deletion variants to find similar fingerprints.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. Replacing that bit with a wildcard makes the segments equal, which turns
the search into an equi-join (Zhang, Qin, Wang, Sun and Lu, "HmSearch", 2013).

Exact duplicates share a fingerprint and are searched only once. Fingerprints that share a segment
are grouped into tiles of bounded size, and the join runs on tiles. Each tile pair is verified in one
step and emits a spanning forest of its edges, so a dense cluster never expands into all of its pairs.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rainledger.llm import documents
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.operators.graphs import connected_components
from rainledger.operators.hot_keys import skew_safe_join, with_group_aggregates
from rainledger.session import materialize

_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text's word shingles as a signed integer.

    The text is split on ASCII whitespace, and only ASCII letters are lowercased. Every shingle,
    including duplicates, is hashed with XXH64, and an output bit is set if it is set in more than
    half of the hashes. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows get
    identical results. Null ids are ignored when choosing ``component_id``, so it is null only if all
    ids in the component are null. Empty input returns no rows. Existing columns with the output
    names are overwritten.
    """
    components = _assign_components(docs, shingle_words, max_distance, tile_size)
    return documents.join_results(
        docs, components.select(DOCUMENT_KEY, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, choosing a row with the smallest id."""
    components = materialize(
        _assign_components(docs, shingle_words, max_distance, tile_size), "components"
    )
    min_id_key = when(
        col(DOCUMENT_KEY)["doc_id"].eqNullSafe(col("component_id")), col(DOCUMENT_KEY)
    )
    with_canonical_key = with_group_aggregates(
        components, ["root"], F.min(min_id_key).alias("leader")
    )
    return documents.deduplicate_documents(
        docs, with_canonical_key.withColumn("kept", col(DOCUMENT_KEY) == col("leader"))
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS or tile_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and tile_size positive")
    segment_bounds = [
        index * _BITS // (max_distance // 2 + 1)
        for index in range(max_distance // 2 + 2)
    ]
    tiles = materialize(
        _build_tiles(fingerprints, segment_bounds, tile_size), "fingerprint-tiles"
    )
    pairs = _find_candidate_tile_pairs(tiles, segment_bounds, max_distance)
    for side in ("left", "right"):
        members = tiles.select(
            col("tile").alias(f"{side}_tile"), col("members").alias(side)
        )
        pairs = pairs.join(members, f"{side}_tile")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            edges = {
                edge
                for pair in zip(left, right, strict=True)
                for edge in _spanning_links(*pair, max_distance)
            }
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T),
                ["left", "right"],
            )

    return pairs.select("left", "right").mapInArrow(
        verify_candidates, "left long, right long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each document's ``fingerprint``, row count (``rows``), ``component_id`` and component ``root``."""
    hashed_docs = docs.select(
        documents.key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(
        hashed_docs.groupBy(DOCUMENT_KEY, "fingerprint").agg(count("*").alias("rows")),
        "fingerprints",
    )
    vertices = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(col(DOCUMENT_KEY)["doc_id"]).alias("doc_id")
        ),
        "distinct",
    )
    roots = connected_components(
        link_fingerprints(vertices, max_distance, tile_size)
    ).toDF("fingerprint", "root")
    linked_vertices = with_group_aggregates(
        vertices.join(roots, "fingerprint"), ["root"], F.min("doc_id").alias("smallest")
    )
    components = vertices.join(
        linked_vertices.drop("doc_id"), "fingerprint", "left"
    ).select(
        "fingerprint",
        coalesce("root", "fingerprint").alias("root"),
        coalesce("smallest", "doc_id").alias("component_id"),
    )
    return skew_safe_join(hashed_docs, components, ["fingerprint"])


def _build_tiles(
    fingerprints: DataFrame, segment_bounds: list[int], tile_size: int
) -> DataFrame:
    """Bucket fingerprints by segment (bits ``low`` to ``high``) and ``value``, then split each bucket into tiles.

    A tile holds up to roughly ``tile_size`` ``members``. ``varying`` is a mask of the bits that differ among them.
    """
    fingerprint_col = col("fingerprint")
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            shiftrightunsigned(
                shiftleft(fingerprint_col, _BITS - high), _BITS - high + low
            ).alias("value"),
        )
        for low, high in pairwise(segment_bounds)
    ]
    bucket_keys = ["low", "high", "value"]
    segmented = with_group_aggregates(
        fingerprints.select(fingerprint_col, inline(array(*segments))),
        bucket_keys,
        count("*").alias("sharing"),
    )
    salt = pmod(xxhash64(fingerprint_col), ceil(col("sharing") / tile_size))
    return segmented.groupBy(*bucket_keys, salt.alias("part")).agg(
        struct("low", F.min(fingerprint_col).alias("first")).alias("tile"),
        collect_list(fingerprint_col).alias("members"),
        bit_or(fingerprint_col).bitwiseXOR(bit_and(fingerprint_col)).alias("varying"),
    )


def _find_candidate_tile_pairs(
    tiles: DataFrame, segment_bounds: list[int], max_distance: int
) -> DataFrame:
    """Return unique tile pairs whose segments differ in at most one bit, pruning those that cannot hold a match.

    The left side of the join has the variants whose wildcard bit is 0, and the right side those where
    it is 1. Both include the unmodified segment. There are about 60 variant rows per document, so
    each stores only a variant id, and the join derives the signature from the tile id.
    """
    variants = [
        (low, wildcard, (1 << high) - (1 << low) - wildcard)
        for low, high in pairwise(segment_bounds)
        for wildcard in (0, *(1 << bit for bit in range(low, high)))
    ]
    columns = np.array(variants, np.uint64).view(np.int64).T.tolist()
    lows, wildcards, masks = (lit(column).cast("array<long>") for column in columns)

    first_variant_id = array_position(lows, col("low").cast("long")) - 1
    variant_ids = sequence(
        first_variant_id, first_variant_id + col("high") - col("low")
    )
    tile_variants = tiles.select(
        "tile.first", "varying", explode(variant_ids).alias("variant")
    )
    wildcard = wildcards[col("variant")]
    masked_bit = col("first").bitwiseAND(wildcard)
    zero_variants = tile_variants.filter(masked_bit == 0).toDF(
        "left", "left_varying", "variant"
    )
    one_variants = tile_variants.filter(masked_bit == wildcard).toDF(
        "right", "right_varying", "right_variant"
    )

    left, right, variant, right_variant = map(
        col, ("left", "right", "variant", "right_variant")
    )
    same_signature = left.bitwiseAND(masks[variant]) == right.bitwiseAND(
        masks[right_variant]
    )
    joined = zero_variants.join(
        one_variants, same_signature & (variant == right_variant)
    )
    varying_bits = col("left_varying").bitwiseOR(col("right_varying"))
    is_canonical_pair = (
        (wildcard != 0) | (left < right) | ((left == right) & (varying_bits != 0))
    )
    distance_lower_bound = bit_count(
        left.bitwiseXOR(right).bitwiseAND(bitwise_not(varying_bits))
    )
    low = lows[variant].cast("int").alias("low")
    return joined.filter(
        is_canonical_pair & (distance_lower_bound <= max_distance)
    ).select(
        *[
            struct(low, col(side).alias("first")).alias(f"{side}_tile")
            for side in ("left", "right")
        ]
    )


def _spanning_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matches between two tiles, linking each fingerprint to its component's minimum."""
    adjacency = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    left_unvisited = adjacency.any(axis=1)
    right_unvisited = adjacency.any(axis=0)
    while left_unvisited.any():
        rows, component = left_unvisited.argmax(keepdims=True), set()
        while len(rows):
            left_unvisited[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & right_unvisited)
            right_unvisited[columns] = False
            component.update(left[rows].tolist(), right[columns].tolist())
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & left_unvisited)
        root = min(component)
        yield from ((member, root) for member in component - {root})
