"""Impute missing rain amounts from neighbouring readings and from the station's network.

Amounts are modelled as ``ln(1 + amount)``, referred to as intensity. Features are computed per
15-minute slot from leave-one-out aggregates that exclude the station's own readings in that slot.
This prevents target leakage and bounds window sizes by the time range, regardless of how many rows
a station or network has. In all aggregates, ``weight`` is the number of known readings and
``total`` is the sum of their intensities.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expm1,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    log1p,
    median,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rainledger.functions.clock import HOUR_MS, MINUTE_MS, floor_div
from rainledger.functions.readings import (
    MISSING_VALUE,
    is_missing,
    is_valid_amount,
    network,
)
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.operators.rain import get_rain_readings
from rainledger.session import cached, scratch_folder, write_and_read
from rainledger.sources.lake import Lake

log = logging.getLogger(__name__)

_SLOT_MS = 15 * MINUTE_MS


def is_quarter_to() -> Column:
    """Return whether a reading was taken exactly 45 minutes past the hour. This is the default holdout."""
    return pmod("date", lit(HOUR_MS)) == 45 * MINUTE_MS


def impute_rain(
    lake: Lake,
    observations: DataFrame,
    hide: Column | None = None,
    table: str = "rain_estimates",
) -> DataFrame:
    """Write and return an ``estimate`` for each missing reading and each valid reading matching ``hide``.

    Readings matching ``hide`` are held out from training and features; their value is kept as
    ``actual``. The ``<table>_error`` table reports the mean absolute error in intensity on this
    holdout, alongside that of a median baseline. Estimates are never written to the observations table.
    """
    masked = _mask_readings(observations, is_quarter_to() if hide is None else hide)
    with scratch_folder(lake.spark, "imputation") as scratch_dir, lake.change(
        "impute rain"
    ) as change:
        readings = write_and_read(masked, f"{scratch_dir}/readings")
        with cached(_build_slot_context(readings.drop("actual"))) as slots:
            imputed = readings.filter(isnull("known")).join(
                _fit_and_predict(slots), ["station", "slot"]
            )
            estimates = change.store(
                table, imputed.select("station", "date", "actual", "estimate")
            )
        metrics = change.store(f"{table}_error", _error(estimates, readings))
    log.info("Imputed rain: %s", metrics.first())
    return estimates


def _mask_readings(observations: DataFrame, hide: Column) -> DataFrame:
    """Put valid amounts in ``known``, or in ``actual`` if held out. Both are null for missing readings."""
    amount = when(is_valid_amount(), col("value"))
    valid_or_missing = get_rain_readings(observations).filter(
        is_valid_amount() | is_missing()
    )
    return valid_or_missing.select(
        "station",
        "date",
        floor_div(col("date"), _SLOT_MS).alias("slot"),
        when(hide, amount).alias("actual"),
        when(~hide, amount).alias("known"),
    )


def _build_slot_context(readings: DataFrame) -> DataFrame:
    """Compute ``intensity`` and its context per station and slot, flagging slots to impute as ``wanted``."""
    aggregates = count("known").alias("weight"), F.sum(
        coalesce(log1p("known"), lit(0))
    ).alias("total")
    station_slots = readings.groupBy("station", "slot").agg(
        *aggregates, bool_or(isnull("known")).alias("wanted")
    )
    network_slots = readings.groupBy(network().alias("network"), "slot").agg(
        *aggregates
    )
    slots = skew_safe_join(
        _with_station_context(station_slots),
        _build_network_context(network_slots),
        ["network", "slot"],
    )
    peer_mean = _leave_one_out_mean(col("network_total"), col("network_weight"))
    return slots.withColumn("others", peer_mean).drop(
        "network", "network_total", "network_weight", "total"
    )


def _leave_one_out_mean(total: Column, weight: Column) -> Column:
    """Return a group's mean intensity, excluding the current row's contribution."""
    return try_divide(total - col("total"), weight - col("weight"))


def _with_station_context(slots: DataFrame) -> DataFrame:
    """Add station-level intensity features.

    ``usual`` is the station's leave-one-out mean, ``nearest`` interpolates between the previous and
    next known slots, and ``closeness`` is the inverse distance to the closer of the two.
    """
    station_window = Window.partitionBy("station")
    intensity = try_divide("total", "weight").alias("intensity")
    known_slot = when(col("weight") > 0, struct("slot", intensity))

    def last_known(order: Column) -> Column:
        return last(known_slot, ignorenulls=True).over(
            station_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        )

    station_mean = _leave_one_out_mean(
        F.sum("total").over(station_window), F.sum("weight").over(station_window)
    )
    neighbours = {"before": last_known(asc("slot")), "after": last_known(desc("slot"))}
    prev_weight, next_weight = (
        zeroifnull(1 / F.abs(col("slot") - col(name)["slot"])) for name in neighbours
    )
    weighted_sum = prev_weight * zeroifnull(
        "before.intensity"
    ) + next_weight * zeroifnull("after.intensity")
    return slots.withColumns({"usual": station_mean, **neighbours}).select(
        *slots.columns,
        network().alias("network"),
        intensity,
        "usual",
        try_divide(weighted_sum, prev_weight + next_weight).alias("nearest"),
        greatest(prev_weight, next_weight).alias("closeness"),
    )


def _build_network_context(network_slots: DataFrame) -> DataFrame:
    """Return each network slot's aggregates and the leave-one-out mean intensity within one and four slots."""
    network_window = Window.partitionBy("network").orderBy("slot")

    def neighbour_mean(radius: int) -> Column:
        frame = network_window.rangeBetween(-radius, radius)
        return _leave_one_out_mean(
            F.sum("total").over(frame), F.sum("weight").over(frame)
        )

    with_means = network_slots.withColumns(
        {"network_near": neighbour_mean(1), "network_wide": neighbour_mean(4)}
    )
    return with_means.withColumnsRenamed(
        {"total": "network_total", "weight": "network_weight"}
    )


def _with_features(slots: DataFrame) -> DataFrame:
    """Add the ``features`` vector, filling each null intensity with the best available fallback."""
    fallbacks = col("usual"), lit(0.0)
    filled = slots.withColumns(
        {
            "own": coalesce("nearest", "network_near", "network_wide", *fallbacks),
            "near": coalesce("network_near", "network_wide", "nearest", *fallbacks),
            "wide": coalesce("network_wide", "nearest", *fallbacks),
        }
    )
    own = col("own")
    near = col("near")
    closeness = col("closeness")
    base_features = [
        own,
        near,
        col("wide"),
        closeness,
        closeness * (own - near),
        coalesce("usual", own),
    ]
    # Often no other gauge has a known reading in the same slot. Mask the peer features in about half
    # of the training slots so the model learns one set of weights with them and one without.
    use_peers = isnotnull("others") & (
        col("wanted") | (xxhash64("station", "slot") > 0)
    )
    peer_features = [
        when(use_peers, feature).otherwise(0.0)
        for feature in (*base_features, col("others"), lit(1.0))
    ]
    return filled.withColumn(
        "features", array_to_vector(array(*base_features, *peer_features))
    )


def _fit_and_predict(slots: DataFrame) -> DataFrame:
    """Fit a linear regression on slots with known readings and predict amounts for the ``wanted`` slots."""
    examples = _with_features(slots)
    training = examples.filter(col("weight") > 0)
    to_impute = examples.filter("wanted")
    if training.isEmpty():
        return to_impute.select("station", "slot", lit(0.0).alias("estimate"))
    model = LinearRegression(
        labelCol="intensity", weightCol="weight", regParam=1e-3, solver="normal"
    ).fit(training)
    amount = least(greatest(expm1("prediction"), lit(0.0)), lit(MISSING_VALUE - 1.0))
    return model.transform(to_impute).select(
        "station", "slot", amount.alias("estimate")
    )


def _error(estimates: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row with the holdout mean absolute error in intensity for the model and the median baseline."""
    # Amounts are integers below the missing-value sentinel, so an exact median uses bounded memory.
    holdout = estimates.dropna(subset="actual").withColumn(
        "median", readings.agg(median("known")).scalar()
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("actual")))

    return holdout.agg(
        count("*").alias("hidden_readings"),
        mean_absolute_error("estimate").alias("model_error"),
        mean_absolute_error("median").alias("median_error"),
    )
