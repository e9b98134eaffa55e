"""How long outages really last, although holes in the collection cut some short.

An episode that runs into a hole is only known to have lasted *at least* its
duration. Averaging such durations understates outages; the product-limit
estimate used here counts a cut-off episode as long as it was watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import MICROS_PER_MINUTE, micros_between
from dockpulse.operators import episodes
from dockpulse.operators.reports import since


def watched_episodes(readings: DataFrame, start, max_gap_min: int = episodes.MAX_GAP_MIN) -> DataFrame:
    """Episodes since ``start`` whose beginning was seen, and whether their end was (``end_seen``).

    A beginning or an end is seen if the station's in-scope reading before or
    after it is at most ``max_gap_min`` minutes away.
    """
    near = lambda a, b: F.coalesce(micros_between(a, b) <= F.lit(max_gap_min * MICROS_PER_MINUTE), F.lit(False))
    found = episodes.outage_episodes(
        episodes.episode_markers(readings, max_gap_min, with_full=True),
        # Inside an episode every next reading is near, so only the last one can say no.
        start_seen=F.bool_or((F.col("episode_start") == 1) & near("prev_ts", "snapshot_ts")),
        end_seen=F.bool_and(near("snapshot_ts", "next_ts")))
    return since(found, "start_ts", start).where("start_seen").drop("start_seen")


def outage_survival(watched: DataFrame) -> DataFrame:
    """Per outage type and duration at which an episode ended: the percentage still going on after it.

    The windows run over distinct durations, of which there are at most ten
    for each minute of the longest episode.
    """
    durations = (watched.groupBy("outage_type", "duration_min")
                 .agg(F.count(F.lit(1)).alias("_n"), F.count_if("end_seen").alias("n_ended")))
    longer = Window.partitionBy("outage_type").orderBy(F.col("duration_min").desc())
    at_risk = durations.withColumn("n_at_risk", F.sum("_n").over(longer)).where(F.col("n_ended") > 0)
    shorter = (Window.partitionBy("outage_type").orderBy("duration_min")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    going_on = F.product((F.col("n_at_risk") - F.col("n_ended")) / F.col("n_at_risk")).over(shorter)
    return at_risk.select("outage_type", "duration_min", "n_at_risk", "n_ended",
                          (going_on * F.lit(100.0)).alias("still_out_pct"))
