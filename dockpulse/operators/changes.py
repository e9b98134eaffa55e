"""What changed: versions of a station's attributes, and results that late data restates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import micros

ATTRIBUTES = ["station_code", "name", "lat", "lon", "capacity"]

#: Keys of the compared tables, the time in them, and columns that every load may change.
COMPARED = {
    "dim_station": (["station_id"], None, ["n_readings"]),
    "fct_station_hour": (["station_id", "hour_ts"], "hour_ts", []),
    "fct_outage_episode": (["station_id", "start_ts"], "start_ts", ["episode_no"]),
}


def station_history(stations: DataFrame, entries: DataFrame) -> DataFrame:
    """Versions of each station's attributes with the period in which they held.

    ``stations`` is the stored table, ``entries`` are the flattened information
    files with ``landed_at``. Of several observations at one time the last
    counts: the stored row comes first, then files in order. An attribute that
    returns to an earlier value begins a new version.
    """
    columns = ["station_id", F.struct(*ATTRIBUTES).alias("_values")]
    seen = (stations.select(*columns, F.col("loaded_at").alias("_ts"), F.lit(None).cast("long").alias("file_id"),
                            F.lit(None).cast("int").alias("pos"))
            .unionByName(entries.select(*columns, F.col("landed_at").alias("_ts"), "file_id", "pos")))
    last = F.max_by("_values", F.struct(F.col("file_id").isNotNull(), "file_id", "pos"))
    # A station has one row per file at most, so no station outweighs the others.
    by_time = Window.partitionBy("station_id").orderBy("_ts")
    versions = (seen.groupBy("station_id", "_ts").agg(last.alias("_values"))
                .withColumn("_before", F.lag("_values").over(by_time))
                .where(~F.col("_values").eqNullSafe(F.col("_before"))))
    return versions.select("station_id", F.col("_ts").alias("valid_from"),
                           F.lead("_ts").over(by_time).alias("valid_to"), "_values.*")


def restated_rows(name: str, old: DataFrame, new: DataFrame, known_until) -> DataFrame:
    """Per station: rows of table ``name`` that appear, vanish or change from ``old`` to ``new``.

    Fact rows later than ``known_until`` (microseconds) are growth and left out.
    """
    keys, time, restless = COMPARED[name]
    values = F.struct(*(c for c in old.columns if c not in (*keys, *restless)))
    if time is not None:
        new = new.where(micros(time) <= F.lit(known_until))
    both = (old.select(*keys, values.alias("_old"))
            .join(new.select(*keys, values.alias("_new")), keys, "full"))
    added, removed = F.col("_old").isNull(), F.col("_new").isNull()
    return (both.where(~F.col("_old").eqNullSafe(F.col("_new"))).groupBy("station_id")
            .agg(F.count_if(added).alias("n_added"), F.count_if(removed).alias("n_removed"),
                 F.count_if(~added & ~removed).alias("n_changed"))
            .select(F.lit(name).alias("table_name"), "station_id", "n_added", "n_removed", "n_changed"))
