"""How likely a station without outage falls into one within the next two hours.

The forecast rests on two shares of past station-hours that did: those of the same
station, and those of any station with as few bikes or free docks left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import MICROS_PER_HOUR, ts_literal

#: Stations with at least this many bikes and free docks on average are alike.
MOST_LEFT = 12
#: Each station counts as if this many more hours had shown the share of all hours.
LEAN = 20
LEARN_SHARE_PCT = 80


def _hours_later(hours: int):
    return F.timestamp_micros(F.unix_micros("hour_ts") + F.lit(hours * MICROS_PER_HOUR))


def healthy_hours(hourly: DataFrame) -> DataFrame:
    """Station-hours without outage, what was left in them, and whether an outage followed.

    ``fell_into_outage`` is NULL unless both following clock hours have a row.
    Each row is also dealt to the two hours before it, so one grouping replaces a
    window over a station's whole history.
    """
    is_out = F.col("n_outage") > 0
    left = F.least(F.floor(F.least("avg_bikes", "avg_docks")), F.lit(MOST_LEFT)).cast("int")
    seen = hourly.select("station_id", F.explode(F.array(*[
        F.struct(_hours_later(-after).alias("hour_ts"), F.lit(after).alias("after"),
                 is_out.alias("is_out"), left.alias("left")) for after in (0, 1, 2)])).alias("h"))
    own = F.col("h.after") == 0
    rows = seen.groupBy("station_id", "h.hour_ts").agg(
        F.max(F.when(own, ~F.col("h.is_out"))).alias("_healthy"), F.max(F.when(own, F.col("h.left"))).alias("left"),
        F.count_if(~own).alias("_n_after"), F.bool_or(F.col("h.is_out") & ~own).alias("_fell"))
    return rows.where("_healthy").select("station_id", "hour_ts", "left",
                                         F.when(F.col("_n_after") == 2, F.col("_fell")).alias("fell_into_outage"))


def default_cutoff(hourly: DataFrame):
    """The earliest hour with at least 80 % of the distinct hours before it, or None."""
    hours = hourly.select("hour_ts").distinct()
    before = -(-LEARN_SHARE_PCT * hours.count() // 100)
    row = hours.orderBy("hour_ts").offset(before).limit(1).select(F.unix_micros("hour_ts")).first()
    return None if row is None else F.timestamp_micros(F.lit(row[0]))


def learning_hours(healthy: DataFrame, cutoff) -> DataFrame:
    """Station-hours with a known outcome whose two following hours end by ``cutoff``."""
    return healthy.where(F.col("fell_into_outage").isNotNull() & (_hours_later(3) <= ts_literal(cutoff)))


def _shares(learnt: DataFrame, key: str, overall: float) -> DataFrame:
    """``key`` and how often its hours fell into an outage; a rare one leans on the share of all hours."""
    share = (F.count_if("fell_into_outage") + F.lit(LEAN * overall)) / (F.count(F.lit(1)) + F.lit(LEAN))
    return learnt.groupBy(key).agg(share.alias(f"by_{key}"))


def outage_forecast(healthy: DataFrame, learnt: DataFrame, cutoff) -> DataFrame:
    """``p_outage`` for each healthy station-hour from ``cutoff`` on, beside its outcome.

    The odds of the station and those of what is left are multiplied, relative to
    the odds of all hours. With nothing to learn from, every forecast is one half.
    """
    n, n_fell = learnt.agg(F.count(F.lit(1)), F.count_if("fell_into_outage")).first()
    overall = (n_fell + 1) / (n + 2)
    rows = healthy.where(F.col("hour_ts") >= ts_literal(cutoff))
    odds = F.lit((1 - overall) / overall)
    for key in ("station_id", "left"):
        rows = rows.join(_shares(learnt, key, overall), key, "left")
        share = F.coalesce(f"by_{key}", F.lit(overall))
        odds = odds * share / (1 - share)
    return rows.select("station_id", "hour_ts", (odds / (1 + odds)).alias("p_outage"), "fell_into_outage")
