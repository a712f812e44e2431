"""Interleave sources so that every contiguous range of the corpus has the target proportions.

The order is a proportionate-fair schedule (Baruah, Cohen, Plaxton and Varvel, 1996). Block j of a
source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each
slot is assigned to the released block with the earliest deadline. After t slots, every source has
received more than w t - 1 and fewer than w t + 1 of them.

Sources with the same block count share release times and deadlines, so they are grouped into one
round-robin queue, called a lane. The schedule is computed over lanes, whose number stays small even
with many sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    raise_error,
    regexp_extract_all,
    rint,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
)

from rainledger.llm import documents
from rainledger.llm.prefix_sums import range_starts, with_prefix_sums
from rainledger.session import materialize, get_shuffle_partitions

RESULT_COLUMNS = (
    "target",
    "weight",
    "selected",
    "source_offset",
    "block",
    "release",
    "deadline",
    "slot",
)

_RANGES_PER_TASK = 2
# Capping the number of ranges per source only makes each range larger.
_MAX_RANGE_BITS = 14
# Source metadata tables are broadcast up to this total range count; above it they use a regular join.
_BROADCAST_RANGES = 1 << 19


@dataclass(frozen=True)
class TargetWeights:
    """Relative weights of the named sources. All remaining sources are pooled under the ``others`` weight."""

    weights: Mapping[str, float]
    others: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.others]
        ):
            raise ValueError("weights must be finite and not negative")


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Compute a ``weight`` per ``source``, including null, that downsamples large sources without oversampling any.

    Up to the mean source size, the weight equals the size. Above the mean, it grows as the size
    raised to ``exponent``.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(_document_size(size)).alias("size")),
        "source-sizes",
    )
    mean = sizes.select(avg("size")).first()[0] or 1.0
    weight = least("size", ceil(mean * F.pow(col("size") / mean, exponent)))
    return sizes.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    targets: TargetWeights | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
    longest_period: int = 16_384,
    left_overs: bool = True,
) -> DataFrame:
    """Assign documents to positions in the largest mixture that meets the target weights without repeats.

    ``targets`` may be a DataFrame of any size with ``source`` and ``weight`` columns; weights of
    duplicate sources are summed. Each source's documents are randomly ordered by ``seed`` and marked
    ``selected`` until its quota is met. Quotas are measured in documents, or in ``size`` if given,
    such as a column of token counts. Selected documents are split into equal blocks of at most
    ``block_size``, which are then scheduled. Order by ``slot`` and ``source_offset`` to read the
    mixture, as :func:`interleave` does.

    Every row is returned with its source's ``target`` (share of the mixture) and ``weight`` (share
    of the slots, i.e. the target rounded to whole blocks). Selected rows also get a ``block``, that
    block's ``release`` and ``deadline``, and a ``slot``. The schedule repeats after at most about
    ``longest_period`` slots plus one per source, and only one period is computed. A source with
    fewer documents than there are periods leaves some of its slots empty. If ``left_overs`` is
    false, only selected rows are returned, and almost all others are pruned before the shuffle.

    A null source is a separate source if ``targets`` is a DataFrame, and falls under ``others`` in
    :class:`TargetWeights`. Sources without documents are ignored, and those with a zero or missing
    weight are not selected. Null and empty texts count like any other, null sizes count as 1, and
    duplicate rows count separately. Empty input returns no rows. Input columns with the same names
    as the results are overwritten.
    """
    if block_size < 1 or longest_period < 1:
        raise ValueError("block_size and longest_period must be positive")
    spark = docs.sparkSession
    temp_cols = documents.get_unused_column_names(
        docs,
        "source",
        "draw",
        "range",
        "amount",
        "quota",
        "turns",
        "member",
        "turn",
        "phase",
    )
    (
        source_col,
        hash_col,
        range_col,
        amount_col,
        quota_col,
        turns_col,
        member_col,
        turn_col,
        phase_col,
    ) = temp_cols
    key, weights = _keyed_weights(spark, targets)
    sort_hash = xxhash64(lit(seed), "doc_id")
    keyed_docs = docs.withColumns(
        {
            source_col: key,
            hash_col: sort_hash,
            range_col: _hash_range_id(sort_hash, spark),
            amount_col: _document_size(size),
        }
    )
    range_totals = materialize(
        keyed_docs.groupBy(source_col, range_col).agg(
            F.sum(amount_col).alias("source_offset")
        ),
        "source-ranges",
    )
    should_broadcast = range_totals.count() <= _BROADCAST_RANGES

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if should_broadcast else df

    source_sizes = range_totals.groupBy(col(source_col).alias("key")).agg(
        F.sum("source_offset").alias("held")
    )
    quotas = _compute_quotas(weights, source_sizes)
    total_quota = quotas.select(F.sum("quota")).first()[0] or 0
    num_periods = max(1, math.ceil(Fraction(total_quota, block_size * longest_period)))
    size_per_turn = lit(block_size * num_periods)
    allocations = quotas.withColumn(
        "turns", _floor_div(col("quota") + size_per_turn - 1, size_per_turn)
    )
    member_index = row_number().over(Window.partitionBy("turns").orderBy("key")) - 1
    allocations = materialize(
        allocations.withColumn("member", member_index.cast("long")), "source-quotas"
    )
    lanes = (
        allocations.filter("turns > 0")
        .groupBy("turns")
        .agg(count("*").alias("members"), F.min("key").alias("key"))
    )
    lanes = sorted(lanes.collect(), key=lambda lane: lane.key)
    period = max(1, sum(lane.turns * lane.members for lane in lanes))
    allocations = maybe_broadcast(
        allocations.toDF(source_col, quota_col, turns_col, member_col)
    )

    quota, turns, offset, block = map(
        col, (quota_col, turns_col, "source_offset", "block")
    )
    range_offsets = range_starts(
        range_totals, [source_col], range_col, ["source_offset"]
    ).join(allocations, source_col)
    if not left_overs:
        selected_ranges = range_offsets.filter(offset < quota).select(
            source_col, range_col
        )
        keyed_docs = keyed_docs.join(
            maybe_broadcast(selected_ranges), [source_col, range_col], "semi"
        )
    amounts = {"source_offset": col(amount_col)}
    ranked = with_prefix_sums(
        keyed_docs,
        range_offsets,
        [source_col, range_col],
        [hash_col, "doc_id"],
        amounts,
        broadcast=should_broadcast,
    )
    # Stagger sources with less than one document per period so they do not all start in the first period.
    stagger = when(
        quota < num_periods, pmod(xxhash64(lit(seed), source_col), lit(num_periods))
    ).otherwise(0)
    blocks = ranked.withColumns(
        {
            "target": quota / max(1, total_quota),
            "weight": turns / period,
            "selected": offset < quota,
            "block": when(
                offset < quota,
                _mul_add_div(offset, turns * num_periods, stagger, quota),
            ),
        }
    ).withColumn(turn_col, try_mod(block, turns))

    schedule = _schedule_period(spark, lanes, period).toDF(
        turns_col, member_col, turn_col, phase_col
    )
    scheduled = blocks.join(
        maybe_broadcast(schedule), [turns_col, member_col, turn_col], "left"
    ).withColumns(
        {
            "release": _release_time(block, turns, period),
            "deadline": _deadline(block, turns, period),
            "slot": _floor_div(block, turns) * period + col(phase_col),
        }
    )
    mixed = documents.move_columns_to_end(scheduled.drop(*temp_cols), *RESULT_COLUMNS)
    return mixed if left_overs else mixed.filter("selected")


def interleave(
    docs: DataFrame,
    targets: TargetWeights | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources`, unchanged and in mixture order."""
    packed = docs.select(
        "doc_id", "source", _document_size(size).alias("size"), struct("*").alias("row")
    )
    mixed = mix_sources(
        packed, targets, block_size, col("size"), seed, left_overs=False
    )
    return mixed.orderBy("slot", "source_offset").select("row.*")


def _document_size(size: Column | None) -> Column:
    return lit(1) if size is None else greatest(size.cast("long"), lit(1))


def _hash_range_id(sort_hash: Column, spark: SparkSession) -> Column:
    """Return the leading bits of the sort hash, which split even the largest source into equal ranges."""
    bits = min(
        (_RANGES_PER_TASK * get_shuffle_partitions(spark) - 1).bit_length(),
        _MAX_RANGE_BITS,
    )
    return shiftright(sort_hash, 64 - bits)


def _keyed_weights(
    spark: SparkSession, targets: TargetWeights | DataFrame
) -> tuple[Column, DataFrame]:
    """Return a non-null source key expression and a DataFrame with the ``weight`` of each ``key``."""
    key = source_key = coalesce(concat(lit("="), col("source")), lit(""))
    if isinstance(targets, TargetWeights):
        key = when(col("source").isin(list(targets.weights)), source_key).otherwise("")
        names = lit([*targets.weights, None]).cast("array<string>").alias("source")
        values = lit(
            [float(value) for value in [*targets.weights.values(), targets.others]]
        ).alias("weight")
        targets = (
            spark.range(1, numPartitions=1)
            .select(inline(arrays_zip(names, values)))
            .toDF("source", "weight")
        )
    weight = col("weight").cast("double")
    validation_error = raise_error("weights must be finite and not negative")
    validated_weight = when(
        (weight < 0) | (weight >= math.inf), validation_error
    ).otherwise(weight)
    return key, targets.groupBy(source_key.alias("key")).agg(
        F.sum(validated_weight).alias("weight")
    )


def _compute_quotas(weights: DataFrame, source_sizes: DataFrame) -> DataFrame:
    """Compute each source's ``quota``, limited by the source with the lowest size-to-weight ratio."""
    sources = materialize(
        source_sizes.join(weights, "key", "left").fillna({"weight": 0.0}),
        "source-stock",
    )
    limiting_source = F.min(struct(col("held") / col("weight"), "held", "weight"))
    _, limiting_size, limiting_weight = sources.filter("weight > 0").select(
        limiting_source
    ).first()[0] or (0.0, 0, 1.0)
    return sources.select(
        "key",
        least(
            "held", rint(col("weight") * limiting_size / limiting_weight).cast("long")
        ).alias("quota"),
    )


def _schedule_period(
    spark: SparkSession, lanes: Sequence[Row], period: int
) -> DataFrame:
    """Build the earliest-deadline-first schedule for one period.

    Returns the ``phase`` (slot within the period) for each combination of ``turns`` (a source's blocks
    per period, which identifies its lane), ``member`` (source index) and ``turn`` (block index).

    The schedule is a fold over runs of slots. A lane is served until all its members have had their
    turn or another lane is released, so there are at most two runs per turn of a lane. The
    accumulator holds each lane's next block and the run-length encoded schedule as a string, which
    is much cheaper to append to than an array.
    """
    if not lanes:
        return spark.range(0).select(
            *[col("id").alias(name) for name in ("turns", "member", "turn", "phase")]
        )
    turns, members = (
        lit([lane[name] for lane in lanes]).cast("array<long>")
        for name in ("turns", "members")
    )
    zero = lit(0).cast("long")

    def get_next_block(lane: Column, served: Column) -> Column:
        turn = _floor_div(served, members[lane])
        return struct(
            _deadline(turn, turns[lane], period).alias("deadline"),
            lane.alias("lane"),
            served.alias("served"),
            _release_time(turn, turns[lane], period).alias("release"),
        )

    def schedule_next_run(state: Column, _: Column) -> Column:
        now, pending = state["now"], state["waiting"]

        def get_run_length(block: Column) -> Column:
            remaining = members[block.lane] - block.served % members[block.lane]
            next_release = array_min(
                F.filter(pending["release"], lambda release: release > now)
            )
            return when(remaining > 1, least(remaining, next_release - now)).otherwise(
                remaining
            )

        def advance(block: Column, length: Column) -> Column:
            next_block = get_next_block(block.lane, block.served + length)
            next_pending = transform(
                pending,
                lambda entry: when(entry.lane == block.lane, next_block).otherwise(
                    entry
                ),
            )
            runs = concat(state["runs"], block.lane, lit("x"), length, lit(" "))
            return struct(
                (now + length).alias("now"),
                next_pending.alias("waiting"),
                runs.alias("runs"),
            )

        earliest_due = array_min(
            F.filter(pending, lambda entry: entry["release"] <= now)
        )
        next_state = _evaluate_once(
            earliest_due,
            lambda block: _evaluate_once(
                get_run_length(block), lambda length: advance(block, length)
            ),
        )
        return when(now < period, next_state).otherwise(state)

    first_blocks = transform(turns, lambda _, lane: get_next_block(lane, zero))
    initial_state = struct(
        zero.alias("now"), first_blocks.alias("waiting"), lit("").alias("runs")
    )
    max_runs = min(period, 2 * sum(lane.turns for lane in lanes))
    encoded_runs = aggregate(
        sequence("id", lit(max_runs - 1)), initial_state, schedule_next_run
    )["runs"]
    runs = spark.range(1, numPartitions=1).select(
        posexplode(regexp_extract_all(encoded_runs, lit(r"\S+"), 0))
    )
    parts = split("col", "x")
    lane = col("lane")
    length = col("length")
    runs = runs.select(
        "pos", parts[0].cast("int").alias("lane"), parts[1].cast("long").alias("length")
    )
    windows = {
        "phase": Window.orderBy("pos"),
        "served": Window.partitionBy("lane").orderBy("pos"),
    }
    runs = runs.withColumns(
        {name: F.sum(length).over(window) - length for name, window in windows.items()}
    )
    served = col("served") + col("step")
    slots = runs.withColumn("step", explode(sequence(zero, length - 1))).select(
        turns[lane].alias("turns"),
        (served % members[lane]).alias("member"),
        _floor_div(served, members[lane]).alias("turn"),
        (col("phase") + col("step")).alias("phase"),
    )
    return materialize(slots, "mixing-period")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a single-element array so ``value`` is evaluated once, not once per reference."""
    return transform(array(value), func)[0]


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, greatest(divisor, lit(1)))


def _mul_add_div(
    value: Column, multiplier: Column, addend: Column, divisor: Column
) -> Column:
    """Compute ``floor((value * multiplier + addend) / divisor)``, even if the product exceeds 64 bits."""
    return _floor_div(
        value.cast("decimal(19,0)") * multiplier.cast("decimal(18,0)") + addend, divisor
    )


def _release_time(block: Column, turns: Column, period: int) -> Column:
    return _floor_div(block * period, turns)


def _deadline(block: Column, turns: Column, period: int) -> Column:
    return _floor_div((block + 1) * period + turns - 1, turns)
