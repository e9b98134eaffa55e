"""Reports over the marts and the staged readings.

Every report takes an inclusive lower time bound ``start``, applied after the
marts are built: on the reading time, the hour bucket or the episode start (an
episode that straddles ``start`` is excluded whole). Averages of published
rates use the already rounded hourly values, unweighted, as the dashboards do.
All rounding is exact and half away from zero (see ``functions.rounding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.rounding import (
    half_up_ratio,
    half_up_units,
    mean_of_rounded,
    micros_to_minutes,
    percent,
    signed_half_up_ratio,
    to_units,
)
from dockpulse.functions.timecols import (
    MICROS_PER_MINUTE,
    micros_between,
    ts_literal,
    utc_hour_of_day,
)
from dockpulse.operators.episodes import BUCKET_HOURS, MAX_GAP_MIN, episode_markers

MIN_HOURS = 10
TOP_K = 15
CADENCE_S = 300


def since(df: DataFrame, ts_col: str, start) -> DataFrame:
    """Rows of ``df`` with ``ts_col >= start`` (inclusive)."""
    return df.where(F.col(ts_col) >= ts_literal(start))


# ---------------------------------------------------------------- collection


def collection_coverage(readings: DataFrame, start, cadence_s: int = CADENCE_S) -> DataFrame:
    """Distinct snapshots since ``start`` against the count a fixed cadence gives.

    ``n_expected = round(span / cadence)``, with no ``+ 1``; all readings count,
    and further copies of one change nothing.
    """
    agg = since(readings, "snapshot_ts", start).agg(
        F.count_distinct("snapshot_ts").alias("n_snapshots"),
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"))
    return agg.select(
        F.col("n_snapshots").cast("long").alias("n_snapshots"),
        "first_ts",
        "last_ts",
        half_up_units(micros_between("first_ts", "last_ts"), F.lit(cadence_s * 1_000_000), 0)
        .alias("n_expected"))


def coverage_rate(coverage: DataFrame) -> DataFrame:
    """``100 * n_snapshots / n_expected`` to 1 place; NULL when nothing was expected."""
    return coverage.select(
        "n_snapshots", "n_expected",
        percent("n_snapshots", "n_expected", 1).alias("coverage_pct"))


def collection_bursts(readings: DataFrame, start, max_gap_min: int = MAX_GAP_MIN,
                      bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Unbroken runs of collected snapshots (each at most ``max_gap_min`` after the last).

    The distinct snapshot times are chained with the same two-level gaps and
    islands as outage episodes, under one network-wide key, so the run
    detection is spread over time buckets instead of one task.
    """
    snaps = (since(readings, "snapshot_ts", start).select("snapshot_ts").distinct()
             .select(F.lit("network").alias("station_id"), "snapshot_ts",
                     F.lit(True).alias("is_outage")))
    runs = episode_markers(snaps, max_gap_min=max_gap_min, bucket_hours=bucket_hours)
    return (runs.groupBy("episode_no")
                .agg(F.min("snapshot_ts").alias("burst_start"),
                     F.max("snapshot_ts").alias("burst_end"),
                     F.count(F.lit(1)).alias("n_snapshots"))
                .select("burst_start", "burst_end",
                        F.col("n_snapshots").cast("long").alias("n_snapshots"),
                        micros_to_minutes(micros_between("burst_start", "burst_end"), 1)
                        .alias("span_min")))


def oversampling_factor(states: DataFrame, start) -> DataFrame:
    """Operating readings per state really published, since ``start``; no station gate.

    A state is a distinct ``(station_id, last_reported)``; a NULL
    ``last_reported`` is one value per station.
    """
    agg = (since(states, "snapshot_ts", start).where(F.col("is_operating"))
           .agg(F.count(F.lit(1)).alias("n_readings"),
                F.count_distinct(F.struct("station_id", "last_reported")).alias("n_published_states")))
    return agg.select(
        F.col("n_readings").cast("long").alias("n_readings"),
        F.col("n_published_states").cast("long").alias("n_published_states"),
        half_up_ratio("n_readings", "n_published_states", 2).alias("factor"))


# ---------------------------------------------------------------- ranking


def _named_hours(hourly: DataFrame, dim: DataFrame, start) -> DataFrame:
    return (since(hourly, "hour_ts", start)
            .join(dim.select("station_id", "station_name"), "station_id"))


def top_outage_stations(hourly: DataFrame, dim: DataFrame, start, min_hours: int = MIN_HOURS,
                        k: int = TOP_K) -> DataFrame:
    """The ``k`` station names most often in outage since ``start``.

    Groups by name (namesakes merge, a NULL name is one group), keeps groups
    with at least ``min_hours`` station-hours, averages the rounded hourly
    rates to 1 place. Ties on the rounded rate go to the name, NULL last.
    """
    ranked = (_named_hours(hourly, dim, start)
              .groupBy("station_name")
              .agg(F.count(F.lit(1)).alias("n_hours"),
                   mean_of_rounded("outage_pct", 2, 1).alias("outage_pct"),
                   mean_of_rounded("empty_pct", 2, 1).alias("empty_pct"),
                   mean_of_rounded("full_pct", 2, 1).alias("full_pct"))
              .where(F.col("n_hours") >= min_hours))
    return (ranked.orderBy(F.col("outage_pct").desc(), F.col("station_name").asc_nulls_last())
                  .limit(k)
                  .select("station_name", F.col("n_hours").cast("long").alias("n_hours"),
                          "outage_pct", "empty_pct", "full_pct"))


def rebalancing_priorities(top: DataFrame) -> DataFrame:
    """The ranking with its 1-based order and the dominant outage type (a tie is full).

    ``top`` holds at most ``k`` rows, so numbering them in one window is cheap.
    """
    order = Window.orderBy(F.col("outage_pct").desc(), F.col("station_name").asc_nulls_last())
    return top.select(
        F.row_number().over(order).cast("int").alias("priority"),
        "station_name", "n_hours", "outage_pct", "empty_pct", "full_pct",
        F.when(F.col("empty_pct") > F.col("full_pct"), F.lit("empty")).otherwise(F.lit("full"))
         .alias("dominant_type"))


# ---------------------------------------------------------------- durations and profile


def episode_duration_stats(episodes: DataFrame, start) -> DataFrame:
    """Per outage type since ``start``: count, mean, interpolated median and maximum minutes.

    The median is exact: ``percentile`` keeps one counter per distinct duration,
    and durations are tenths of minutes bounded by the longest collection run.
    """
    tenths = to_units("duration_min", 1)
    agg = (since(episodes, "start_ts", start)
           .groupBy("outage_type")
           .agg(F.count(F.lit(1)).alias("n_episodes"),
                mean_of_rounded("duration_min", 1, 1).alias("mean_min"),
                F.percentile(tenths, F.lit(0.5)).alias("_median_tenths"),
                F.max("duration_min").alias("max_min")))
    return agg.select(
        "outage_type",
        F.col("n_episodes").cast("long").alias("n_episodes"),
        "mean_min",
        (F.floor(F.col("_median_tenths") + F.lit(0.5)) / F.lit(10)).cast("double").alias("median_min"),
        F.col("max_min").cast("double").alias("max_min"),
    ).orderBy(F.col("outage_type").desc())


def hourly_outage_profile(hourly: DataFrame, start) -> DataFrame:
    """By UTC hour of day since ``start``: distinct hours and mean empty and full rates."""
    return (since(hourly, "hour_ts", start)
            .withColumn("hour_of_day", utc_hour_of_day("hour_ts"))
            .groupBy("hour_of_day")
            .agg(F.count_distinct("hour_ts").alias("n_hours"),
                 mean_of_rounded("empty_pct", 2, 2).alias("empty_pct"),
                 mean_of_rounded("full_pct", 2, 2).alias("full_pct"))
            .select("hour_of_day", F.col("n_hours").cast("long").alias("n_hours"),
                    "empty_pct", "full_pct")
            .orderBy("hour_of_day"))


def _by_type(profile: DataFrame) -> DataFrame:
    return profile.select(
        "hour_of_day",
        F.explode(F.array(
            F.struct(F.lit("empty").alias("outage_type"), F.col("empty_pct").alias("pct")),
            F.struct(F.lit("full").alias("outage_type"), F.col("full_pct").alias("pct")),
        )).alias("_t")).select("_t.outage_type", "hour_of_day", "_t.pct")


def peak_hours(profile: DataFrame) -> DataFrame:
    """Hour of day at which the empty rate, and the full rate, peak (earliest on a tie)."""
    best = F.max_by(F.struct("hour_of_day", "pct"),
                    F.struct(F.col("pct"), -F.col("hour_of_day")))
    return (_by_type(profile).groupBy("outage_type").agg(best.alias("_b"))
            .select("outage_type", F.col("_b.hour_of_day").alias("peak_hour"),
                    F.col("_b.pct").alias("peak_pct")))


def rebalancing_plan(priorities: DataFrame, hourly: DataFrame, dim: DataFrame, peaks: DataFrame,
                     start) -> DataFrame:
    """Ranked stations with the hour at which their dominant outage type peaks.

    For each ranked name, the station-hours of that name since ``start`` are
    averaged per hour of day on the dominant type's rate; the best hour wins,
    earliest on a tie. The ranked names are few, so the semi-join that keeps
    their hours is broadcast by the planner.
    """
    names = priorities.select("station_name", "dominant_type", "priority")
    hours = _named_hours(hourly, dim, start)
    hours = hours.join(F.broadcast(names), hours["station_name"].eqNullSafe(names["station_name"]))
    rate = F.when(F.col("dominant_type") == "empty", F.col("empty_pct")).otherwise(F.col("full_pct"))
    per_hour = (hours.select("priority", utc_hour_of_day("hour_ts").alias("hour_of_day"),
                             to_units(rate, 2).alias("_units"))
                .groupBy("priority", "hour_of_day")
                .agg(F.sum("_units").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    exact_mean = F.col("_sum").cast("decimal(20,0)") / F.col("_n").cast("decimal(12,0)")
    best = (per_hour.groupBy("priority")
            .agg(F.max_by(F.struct("hour_of_day", "_sum", "_n"),
                          F.struct(exact_mean, -F.col("hour_of_day"))).alias("_b"))
            .select("priority", F.col("_b.hour_of_day").alias("peak_hour"),
                    half_up_ratio(F.col("_b._sum"), F.col("_b._n") * F.lit(100), 1).alias("peak_pct")))
    network = peaks.select(F.col("outage_type").alias("dominant_type"),
                           F.col("peak_hour").alias("network_peak_hour"))
    return (priorities.join(best, "priority", "left")
            .join(F.broadcast(network), "dominant_type", "left")
            .select("priority", "station_name", "dominant_type", "outage_pct",
                    F.col("peak_hour").cast("int").alias("peak_hour"), "peak_pct",
                    F.col("network_peak_hour").cast("int").alias("network_peak_hour"))
            .orderBy("priority"))


# ---------------------------------------------------------------- network rates


def network_rates(readings: DataFrame, start) -> DataFrame:
    """Shares of in-scope readings since ``start`` that were empty, full or in outage."""
    agg = since(readings, "snapshot_ts", start).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("is_empty")).alias("_e"),
        F.count_if(F.col("is_full")).alias("_f"),
        F.count_if(F.col("is_outage")).alias("_o"))
    return agg.select(
        F.col("n_readings").cast("long").alias("n_readings"),
        percent("_e", "n_readings", 2).alias("empty_pct"),
        percent("_f", "n_readings", 2).alias("full_pct"),
        percent("_o", "n_readings", 2).alias("outage_pct"))


def published_states(readings: DataFrame, start) -> DataFrame:
    """One row per station and ``last_reported`` value with its first in-scope reading.

    A NULL ``last_reported`` forms one group per station.
    """
    first = F.min_by(F.struct("is_outage", "is_empty", "is_full"), F.col("snapshot_ts"))
    return (since(readings, "snapshot_ts", start)
            .groupBy("station_id", "last_reported")
            .agg(F.min("snapshot_ts").alias("first_seen"),
                 F.count(F.lit(1)).alias("n_readings"),
                 first.alias("_f"))
            .select("station_id", "last_reported", "first_seen",
                    F.col("n_readings").cast("long").alias("n_readings"),
                    F.col("_f.is_outage").alias("is_outage"),
                    F.col("_f.is_empty").alias("is_empty"),
                    F.col("_f.is_full").alias("is_full")))


def rate_by_basis(readings: DataFrame, start) -> DataFrame:
    """Outage rate per reading against per published state, to 3 places, and the gap.

    One grouping by state gives both bases: the readings and their outage count
    add up to the per-reading figures, the state's first reading gives the
    per-state one.
    """
    states = (since(readings, "snapshot_ts", start)
              .groupBy("station_id", "last_reported")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.count_if(F.col("is_outage")).alias("_o"),
                   F.min_by("is_outage", "snapshot_ts").alias("_first_out")))
    agg = states.agg(F.sum("_n").alias("n_readings"),
                     F.sum("_o").alias("_o"),
                     F.count(F.lit(1)).alias("n_states"),
                     F.count_if(F.col("_first_out")).alias("_so"))
    reading_units = half_up_units(F.col("_o") * 100, "n_readings", 3)
    state_units = half_up_units(F.col("_so") * 100, "n_states", 3)
    return agg.select(
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"),
        F.col("n_states").cast("long").alias("n_states"),
        (reading_units / F.lit(1000)).cast("double").alias("per_reading_pct"),
        (state_units / F.lit(1000)).cast("double").alias("per_state_pct"),
        ((state_units - reading_units) / F.lit(1000)).cast("double").alias("gap_pct"))


# ---------------------------------------------------------------- per-station diagnostics


def reporting_diagnostics(states: DataFrame, start) -> DataFrame:
    """Per station since ``start``: publication count, staleness and self-declared outages."""
    delay = F.when(F.col("last_reported").isNotNull(),
                   micros_between("last_reported", "snapshot_ts").cast("decimal(38,0)"))
    agg = (since(states, "snapshot_ts", start)
           .groupBy("station_id")
           .agg(F.count(F.lit(1)).alias("n_readings"),
                F.count_distinct("last_reported").alias("n_published_states"),
                F.sum(delay).alias("_delay_sum"),
                F.count(delay).alias("_delay_n"),
                F.min("last_reported").alias("_lr_min"),
                F.max("last_reported").alias("_lr_max"),
                F.count_if(~F.col("accepts_rentals")).alias("_not_renting"),
                F.count_if(~F.col("accepts_returns")).alias("_not_returning")))
    intervals = F.when(F.col("n_published_states") >= 2, F.col("n_published_states") - 1)
    return agg.select(
        "station_id",
        F.col("n_readings").cast("long").alias("n_readings"),
        F.col("n_published_states").cast("long").alias("n_published_states"),
        signed_half_up_ratio("_delay_sum", F.col("_delay_n") * F.lit(MICROS_PER_MINUTE), 1)
        .alias("mean_delay_min"),
        signed_half_up_ratio(micros_between("_lr_min", "_lr_max"),
                             intervals * F.lit(MICROS_PER_MINUTE), 1).alias("mean_interval_min"),
        (F.col("_not_renting") > 0).alias("ever_not_renting"),
        (F.col("_not_returning") > 0).alias("ever_not_returning"))


def scope_summary(dim: DataFrame, readings: DataFrame, hourly: DataFrame, episodes: DataFrame,
                  start) -> DataFrame:
    """Station counts behind the published scope, plus station-hours and episodes since ``start``.

    Each count comes from its own aggregate; the one-row results are stacked
    and summed, so no join is needed.
    """
    flagged = (readings.where((F.col("is_renting") == 0) | (F.col("is_returning") == 0))
               .select("station_id").distinct())
    zero = F.lit(0).cast("long")
    parts = [
        dim.agg(F.count(F.lit(1)).alias("n_stations"),
                F.count_if(F.col("is_active")).alias("n_retained"),
                F.count_if((F.col("n_readings") > 0) & (F.col("max_bikes") == 0)).alias("n_never_stocked")),
        dim.join(flagged, "station_id", "left_semi").agg(F.count(F.lit(1)).alias("n_out_of_service")),
        since(hourly, "hour_ts", start).agg(F.count(F.lit(1)).alias("n_station_hours")),
        since(episodes, "start_ts", start).agg(F.count(F.lit(1)).alias("n_episodes")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = ["n_stations", "n_retained", "n_out_of_service", "n_never_stocked",
             "n_station_hours", "n_episodes"]
    return stacked.agg(*[F.coalesce(F.sum(n), zero).cast("long").alias(n) for n in names])


def recurring_outage_hours(hourly: DataFrame, start) -> DataFrame:
    """Per station and UTC hour of day since ``start``: on what share of days it was in outage.

    ``n_days`` counts the dates with a station-hour row at that hour,
    ``n_outage_days`` those whose hour held at least one outage reading;
    ``outage_day_pct`` is their ratio in percent, rounded exactly to 1 place.
    A rebalancing round is best planned for hours that recur day after day.
    """
    rows = since(hourly, "hour_ts", start).select(
        "station_id", utc_hour_of_day("hour_ts").alias("hour_of_day"), "n_outage")
    agg = (rows.groupBy("station_id", "hour_of_day")
           .agg(F.count(F.lit(1)).alias("n_days"),
                F.count_if(F.col("n_outage") > 0).alias("n_outage_days")))
    return agg.select("station_id", "hour_of_day",
                      F.col("n_days").cast("long").alias("n_days"),
                      F.col("n_outage_days").cast("long").alias("n_outage_days"),
                      percent("n_outage_days", "n_days", 1).alias("outage_day_pct"))
