"""Score toxicity with a k-nearest-neighbours classifier and return the neighbours as evidence.

With plain TF-IDF, neighbours match on topic and language rather than tone, so each term is also
weighted by its association with toxicity in the training labels. Every term in the training examples
has a positive weight, and cosine similarity is computed exactly over the full vocabulary.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rainledger.llm import documents
from rainledger.llm.block_max import BlockMaxIndex
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.session import materialize

# Each word's prefix is also counted as a stem, so that inflected forms of an insult match.
_STEM_LENGTH = 5
_STEM_MARKER = "*"
# One of this many folds is held out to calibrate the votes.
_CALIBRATION_FOLDS = 4
# Weight of an extra "clean" vote, which limits the influence of a few distant neighbours.
_VOTE_SHRINKAGE = 0.1
# Baseline relevance of every term regardless of labels, so that non-toxic texts also have neighbours.
_BASE_RELEVANCE = 1e-5
# The baseline decays for terms in more than this many examples, since they are less discriminative.
_RARE_TERM_THRESHOLD = 16

_VECTOR_TYPE = pa.list_(pa.struct({"term": pa.int32(), "count": pa.int32()}))
_NEIGHBOURS_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()})
)
_SEARCH_RESULT_TYPE = pa.struct(
    {
        "neighbours": _NEIGHBOURS_TYPE,
        "signs": pa.float64(),
        "cues": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ClassifierConfig:
    """Classifier hyperparameters. Each task holds an index of all terms in up to ``max_examples`` texts."""

    neighbours: int = 15
    # Maximum number of labelled rows to train on. Larger inputs are sampled uniformly.
    max_examples: int = 50_000
    # Association score (twice the log-likelihood ratio) at which a term gets half the maximum weight.
    half_association: float = 20.0
    # The likelihood ratio tests "this many times as frequent in toxic examples" against "equally frequent".
    cue_lift: float = 200.0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, the ``neighbours`` that voted, and the document's ``cues``.

    ``labels`` maps the ``doc_id`` of a subset of the documents to ``toxic`` (0 or 1). A score depends
    only on the text. Votes are weighted by cosine similarity, and Platt scaling converts the toxic
    vote share into a probability. The scaling is fitted on holdout examples, using a separate index
    built without them. Document frequencies are computed over all documents.

    ``cues`` is explanatory only: it lists the terms with at least half the model's highest relevance.
    A text that shares no terms with any example, such as a null or empty text, has no neighbours and
    is scored as having no toxic votes.

    Null labels and labels for unknown ids are ignored. Identical texts are deduplicated into one
    example, which is toxic if any of their labels is. Ties between neighbours are broken
    deterministically. Without labels, every score is 0. Duplicate rows get identical results, and
    empty input returns no rows. Existing columns with the output names are overwritten.
    """
    examples = materialize(
        _examples(docs, labels, config.max_examples), "toxicity-examples"
    )
    vocab, class_counts, train_class_counts = _build_vocabulary(
        examples, config.cue_lift
    )
    texts = _distinct_texts(docs)
    idf = _compute_idf(texts, vocab, len(class_counts))
    example_vectors = materialize(
        examples.withColumn("vector", _pack_vector(vocab)).drop("text"), "term-vectors"
    )

    calibration_search = _build_knn_search(
        example_vectors.filter(~col("aside")), vocab, idf, train_class_counts, config
    )
    holdout_results = (
        examples.filter("aside")
        .select("toxic", calibration_search.alias("found"))
        .select("toxic", "found.*")
    )
    holdout_votes = holdout_results.select(
        _weighted_vote().alias("vote"), "toxic"
    ).toArrow()
    slope, intercept = _fit_platt_scaling(
        holdout_votes["vote"].to_numpy(), holdout_votes["toxic"].to_numpy()
    )

    search = _build_knn_search(example_vectors, vocab, idf, class_counts, config)
    search_results = texts.select(documents.key(), search.alias("found")).select(
        DOCUMENT_KEY, "found.*"
    )
    score = (
        1 / (1 + exp(-(slope * _weighted_vote() + intercept)))
        if slope > 0
        else _weighted_vote()
    )
    scored = search_results.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
    return documents.join_results(
        docs, scored.select(DOCUMENT_KEY, "score", "predicted", "neighbours", "cues")
    )


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts, with a text hash (``draw``) and holdout flag (``aside``)."""
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    # Downsample first to reduce the rows sent to the single task that applies the limit.
    downsampled = valid_labels.filter(
        pmod(
            xxhash64("doc_id"), lit(max(1, valid_labels.count() // (2 * max_examples)))
        )
        == 0
    )
    sampled_labels = downsampled.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", documents.key(), documents.text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    first_doc = F.min(struct(DOCUMENT_KEY, "text")).alias("first")
    deduplicated = texts.groupBy(col(DOCUMENT_KEY)["text_hash"].alias("draw")).agg(
        first_doc, F.max("toxic").alias("toxic")
    )
    return deduplicated.select(
        "first.*",
        "toxic",
        "draw",
        (pmod("draw", _CALIBRATION_FOLDS) == 0).alias("aside"),
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct (``doc_id``, ``text``) rows."""
    row_counts = docs.groupBy(documents.key()).agg(count("*").alias("rows"))
    return documents.deduplicate_documents(
        docs.select("doc_id", "text"), row_counts.withColumn("kept", lit(True))
    )


def _term_counts(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return sparse term counts as (row indices, term ids, counts, vocabulary), restricted to ``vocab`` if given."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    # Lowercase, split on punctuation and stem only the distinct whitespace-delimited tokens.
    words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    token_ids = pc.list_parent_indices(words).to_numpy()
    words = words.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    stems = pc.utf8_replace_slice(
        words.filter(lengths >= _STEM_LENGTH), _STEM_LENGTH, 2**31 - 1, _STEM_MARKER
    )
    terms = pa.concat_arrays([words.filter(lengths > 0), stems]).cast(pa.string())
    token_ids = np.concatenate(
        [token_ids[lengths > 0], token_ids[lengths >= _STEM_LENGTH]]
    )

    terms = terms.dictionary_encode()
    vocab = terms.dictionary if vocab is None else vocab
    # Look up the vocabulary in this batch's terms, since they make a much smaller hash table.
    positions = pc.index_in(vocab, terms.dictionary)
    term_ids = np.full(len(terms.dictionary), -1, np.int32)
    term_ids[positions.drop_null().to_numpy()] = pc.indices_nonzero(
        positions.is_valid()
    ).to_numpy()
    term_ids = term_ids[terms.indices.to_numpy()]
    order = np.flatnonzero(term_ids >= 0)
    order = order[np.argsort(token_ids[order], kind="stable")]
    offsets = np.searchsorted(
        token_ids[order], np.arange(len(encoded_tokens.dictionary) + 1)
    )
    terms_per_token = pa.LargeListArray.from_arrays(offsets, term_ids[order]).take(
        encoded_tokens.indices
    )
    rows = (
        pc.list_parent_indices(tokens)
        .take(pc.list_parent_indices(terms_per_token))
        .to_numpy()
    )
    row_term_keys, counts = np.unique(
        rows << 32 | terms_per_token.flatten().to_numpy(), return_counts=True
    )
    return row_term_keys >> 32, row_term_keys.astype(np.int32), counts, vocab


def _batch_slices(texts: pa.Array, batch_bytes: int = 2 << 20) -> Iterator[slice]:
    """Return row slices of about ``batch_bytes`` of text each, since tokenising uses many times the input's memory."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def _build_vocabulary(
    examples: DataFrame, lift: float
) -> tuple[Broadcast, np.ndarray, np.ndarray]:
    """Build and broadcast the vocabulary, sorted by descending association with toxicity.

    Also return each term's clean and toxic example counts, first including and then excluding the holdout set.
    """

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in _batch_slices(batch["text"])
        ):
            rows, term_ids, _, terms = _term_counts(chunk["text"])
            cell_counts = np.bincount(
                4 * term_ids + chunk["cell"].to_numpy()[rows], minlength=4 * len(terms)
            )
            yield pa.record_batch(
                [terms, *cell_counts.reshape(-1, 4).T], ["term", *count_cols]
            )

    count_cols = ["clean", "toxic", "clean_aside", "toxic_aside"]
    labelled_texts = examples.select(
        "text", (col("toxic") + 2 * col("aside").cast("int")).alias("cell")
    )
    partial_counts = labelled_texts.mapInArrow(
        count_by_class,
        "term string, " + ", ".join(f"{name} long" for name in count_cols),
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(*[F.sum(name).cast("int").alias(name) for name in count_cols])
        .toArrow()
    )
    count_matrix = np.column_stack([totals[name].to_numpy() for name in count_cols])
    class_counts = count_matrix[:, :2] + count_matrix[:, 2:]
    train_class_counts = count_matrix[:, :2]
    term_scores = pa.table(
        {"overall": _association_scores(class_counts, lift), "term": totals["term"]}
    )
    order = pc.sort_indices(
        term_scores, [("overall", "descending"), ("term", "ascending")]
    ).to_numpy()
    vocab = totals["term"].combine_chunks().cast(pa.string()).take(order)
    return (
        examples.sparkSession.sparkContext.broadcast(vocab),
        class_counts[order],
        train_class_counts[order],
    )


def _association_scores(class_counts: np.ndarray, lift: float) -> np.ndarray:
    """Return twice the log-likelihood ratio of ``lift`` versus no lift, given each term's clean and toxic counts."""
    toxic_counts = class_counts[:, 1]
    total_counts = class_counts.sum(axis=1)
    base_rate = toxic_counts.sum() / max(1, total_counts.sum())
    return 2 * (
        toxic_counts * np.log(lift) - total_counts * np.log1p((lift - 1) * base_rate)
    )


def _cue_probability(association: np.ndarray, midpoint: float) -> np.ndarray:
    """Return the posterior probability that each term is a cue, with the prior chosen to give 0.5 at ``midpoint``."""
    return np.exp(-np.logaddexp(0, (midpoint - association) / 2))


def _relevance_weights(
    class_counts: np.ndarray, config: ClassifierConfig
) -> np.ndarray:
    """Return each term's TF-IDF multiplier, which is positive for every term that occurs in the examples."""
    total_counts = class_counts.sum(axis=1)
    cue_probability = _cue_probability(
        _association_scores(class_counts, config.cue_lift), config.half_association
    )
    return np.where(
        total_counts > 0,
        cue_probability
        + _BASE_RELEVANCE / (1 + (total_counts / _RARE_TERM_THRESHOLD) ** 6),
        0,
    )


def _term_vectors(texts: pa.Array, vocab: pa.Array) -> Iterator[pa.Array]:
    """Yield sparse (term id, count) vectors over ``vocab``, one chunk of texts at a time."""
    for chunk in (texts[rows] for rows in _batch_slices(texts)):
        rows, term_ids, counts, _ = _term_counts(chunk, vocab)
        entries = pa.StructArray.from_arrays(
            [term_ids, counts.astype(np.int32)], ["term", "count"]
        )
        yield pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(chunk) + 1)), entries
        )


def _pack_vector(vocab: Broadcast) -> Column:
    """Encode each text's term vector as its length followed by the compressed delta-encoded term ids and their counts."""

    def pack(entries: pa.Array) -> bytes:
        term_ids, counts = (field.to_numpy() for field in entries.flatten())
        values = np.concatenate([np.diff(term_ids, prepend=0), counts]).astype("<i4")
        # Group bytes by significance for better compression, since the high bytes are nearly all zero.
        return len(entries).to_bytes(4) + zlib.compress(
            values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )

    @arrow_udf("binary")
    def packed_vector(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                pack(vector.values)
                for chunk in _term_vectors(texts, vocab.value)
                for vector in chunk
            ],
            pa.binary(),
        )

    return packed_vector(documents.text())


def _unpack_vector(vector: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = (
        np.frombuffer(zlib.decompress(vector[4:]), np.uint8).reshape(4, -1).T.tobytes()
    )
    deltas, counts = np.frombuffer(values, "<i4").reshape(2, -1)
    return np.cumsum(deltas), counts


def _compute_idf(texts: DataFrame, vocab: Broadcast, vocab_size: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra element after the last term holds the document count.
        totals = np.zeros(vocab_size + 1, np.int64)
        for vectors in (
            chunk for batch in batches for chunk in _term_vectors(batch[0], vocab.value)
        ):
            np.add.at(totals, vectors.flatten().field("term").to_numpy(), 1)
            totals[vocab_size] += len(vectors)
        nonzero_ids = np.flatnonzero(totals)
        yield pa.record_batch({"term": nonzero_ids, "times": totals[nonzero_ids]})

    partial_counts = texts.select(documents.text()).mapInArrow(
        count_doc_frequencies, "term long, times long"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("times").alias("times")).toArrow()
    )
    frequencies = np.zeros(vocab_size + 1)
    frequencies[total_counts["term"].to_numpy()] = total_counts["times"].to_numpy()
    return 1 + np.log((1 + frequencies[vocab_size]) / (1 + frequencies[:vocab_size]))


def _unit_weights(
    term_ids: np.ndarray, counts: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return one text's term weights, (1 + ln count) times the term's factor, scaled to unit L2 norm."""
    weights = (1 + np.log(counts)) * factors[term_ids]
    return weights / np.sqrt(np.square(weights).sum())


class _TermCountVectors:
    """Sparse unit vectors that bit-pack each entry's term and count into one integer. Weights are computed on demand."""

    def __init__(self, packed_vectors: pa.Array, factors: np.ndarray):
        sizes, seen_counts = [], set()
        self._norms = np.empty(len(packed_vectors))
        for row, vector in enumerate(packed_vectors):
            term_ids, counts = _unpack_vector(vector.as_py())
            self._norms[row] = np.sqrt(
                np.square((1 + np.log(counts)) * factors[term_ids]).sum()
            )
            sizes.append(len(term_ids))
            seen_counts.update(counts[counts > 1].tolist())
        distinct_counts = np.array([1, *sorted(seen_counts)])
        self.edges = np.cumsum([0, *sizes])
        self._factors = factors
        self._damped = 1 + np.log(distinct_counts)
        self._bits = len(seen_counts).bit_length()
        self._codes = np.empty(
            self.edges[-1],
            np.uint32 if len(factors) << self._bits <= 2**32 else np.int64,
        )
        for vector, start, end in zip(
            packed_vectors, self.edges[:-1], self.edges[1:], strict=True
        ):
            term_ids, counts = _unpack_vector(vector.as_py())
            self._codes[start:end] = (
                term_ids << self._bits | distinct_counts.searchsorted(counts)
            )

    def terms(self, entries: np.ndarray | slice) -> np.ndarray:
        return self._codes[entries] >> self._bits

    def weights(self, entries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        codes = self._codes.take(entries)
        weights = self._damped.take(
            codes & ((1 << self._bits) - 1)
        ) * self._factors.take(codes >> self._bits)
        return (weights / self._norms.take(rows)).astype(np.float32)


@dataclass
class _KnnModel:
    """Packed example vectors and per-term statistics. The index is much larger, so each worker builds it locally."""

    vectors: pa.Array | _TermCountVectors
    factors: np.ndarray
    strength: np.ndarray
    is_cue: np.ndarray

    @cached_property
    def index(self) -> BlockMaxIndex:
        # Free the packed vectors and the memory left over from tokenising before building the index.
        if isinstance(self.vectors, pa.Array):
            self.vectors = _TermCountVectors(self.vectors, self.factors)
        pa.default_memory_pool().release_unused()
        return BlockMaxIndex.of(self.vectors)


def _build_knn_search(
    examples: DataFrame,
    vocab: Broadcast,
    idf: np.ndarray,
    class_counts: np.ndarray,
    config: ClassifierConfig,
) -> Column:
    """Build a struct column of each text's ``neighbours`` in ``examples``, ``cues`` and weighted toxic term count (``signs``)."""
    association = _association_scores(class_counts, config.cue_lift)
    relevance = _relevance_weights(class_counts, config)
    is_cue = (association > 0) & (relevance >= relevance.max(initial=0) / 2)
    # Halve the evidence threshold for ``signs``; otherwise insults in languages with few labels would get no weight.
    strength = _cue_probability(association, config.half_association / 2)
    strength = (strength / strength.max(initial=_BASE_RELEVANCE)).astype(np.float32)
    table = (
        examples.select(
            col(DOCUMENT_KEY)["doc_id"].alias("doc_id"), "toxic", "draw", "vector"
        )
        .toArrow()
        .sort_by("draw")
    )
    doc_ids = table["doc_id"].to_numpy()
    labels = table["toxic"].to_numpy()
    sc = examples.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        _KnnModel(table["vector"].combine_chunks(), idf * relevance, strength, is_cue)
    )

    def search(vectors: pa.Array) -> pa.Array:
        model = broadcast_model.value
        rows = pc.list_parent_indices(vectors).to_numpy()
        term_ids, counts = (field.to_numpy() for field in vectors.flatten().flatten())
        has_weight = model.factors[term_ids] > 0
        rows = rows[has_weight]
        term_ids = term_ids[has_weight]
        counts = counts[has_weight]
        row_range = np.arange(len(vectors) + 1)
        offsets = np.searchsorted(rows, row_range)
        neighbours = [[]] * len(vectors)
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            weights = _unit_weights(
                term_ids[row_slice], counts[row_slice], model.factors
            )
            top_k, cosines = model.index.nearest(
                term_ids[row_slice], weights, config.neighbours
            )
            neighbours[row] = list(
                zip(
                    doc_ids[top_k].tolist(),
                    labels[top_k].tolist(),
                    cosines.tolist(),
                    strict=True,
                )
            )

        weighted_counts = np.bincount(
            rows, counts * model.strength[term_ids], len(vectors)
        ).astype(np.float64)
        cue_mask = model.is_cue[term_ids]
        cues = pa.ListArray.from_arrays(
            np.searchsorted(rows[cue_mask], row_range),
            vocab.value.take(term_ids[cue_mask]),
        )
        return pa.StructArray.from_arrays(
            [pa.array(neighbours, _NEIGHBOURS_TYPE), weighted_counts, cues],
            fields=list(_SEARCH_RESULT_TYPE),
        )

    @arrow_udf(from_arrow_type(_SEARCH_RESULT_TYPE))
    def nearest_examples(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [search(vectors) for vectors in _term_vectors(texts, vocab.value)]
        )

    return nearest_examples(documents.text())


def _weighted_vote() -> Column:
    """Return the similarity-weighted share of toxic ``neighbours``, discounted when ``signs`` is low.

    Cosine similarity ignores magnitude, so without the discount a single cue would count as much as ten.
    """
    toxic_weight = aggregate(
        "neighbours", lit(0.0), lambda acc, x: acc + x["cosine"] * x["toxic"]
    )
    total_weight = aggregate(
        "neighbours", lit(_VOTE_SHRINKAGE), lambda acc, x: acc + x["cosine"]
    )
    return toxic_weight / total_weight * col("signs") / (col("signs") + 1)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept, or zeros if the votes or labels are constant."""
    if len(np.unique(votes)) < 2 or len(np.unique(labels)) < 2:
        return 0.0, 0.0
    order = np.lexsort((labels, votes))
    features = np.column_stack([votes[order], np.ones(len(votes))])
    positives = labels.sum()
    targets = np.where(
        labels[order],
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    # Scaling each step by an upper bound on the Hessian guarantees descent (Boehning and Lindsay, 1988).
    step = 4 * np.linalg.pinv(features)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step @ (targets - 1 / (1 + np.exp(-features @ coefficients)))
    return float(coefficients[0]), float(coefficients[1])
