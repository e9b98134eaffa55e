"""Van transfers between stations with too many bikes and stations with too few."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators.rounds import distance_m, neighbour_stations

REACH_M = 5000


def transfer_pairs(sheet: DataFrame, dim: DataFrame, radius_m: int = REACH_M) -> DataFrame:
    """Givers and takers of one hour at most ``radius_m`` whole metres apart, with the bikes each has to move.

    ``sheet`` holds ``hour_of_day, station_id, bikes_to_move``: negative gives,
    positive takes. Stations without a position or an amount are left out.
    """
    placed = (dim.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("station_id", "latitude", "longitude"))
    side = lambda name: placed.select(F.col("station_id").alias(f"{name}_station_id"),
                                      F.struct("latitude", "longitude").alias(f"_{name}"))
    # Half a metre more, since distances are rounded before they are compared.
    near = neighbour_stations(placed.join(sheet.select("station_id").distinct(), "station_id", "left_semi"), radius_m + 1)
    metres = F.floor(distance_m(*(F.col(c) for c in ("_from.latitude", "_from.longitude", "_to.latitude",
                                                      "_to.longitude"))) + F.lit(0.5))
    pairs = (near.toDF("from_station_id", "to_station_id").join(side("from"), "from_station_id")
             .join(side("to"), "to_station_id").select("from_station_id", "to_station_id", metres.alias("distance_m"))
             .where(F.col("distance_m") <= radius_m))
    amount = F.col("bikes_to_move").cast("long")
    gives = sheet.where(amount < 0).select("hour_of_day", F.col("station_id").alias("from_station_id"), (-amount).alias("_give"))
    takes = sheet.where(amount > 0).select("hour_of_day", F.col("station_id").alias("to_station_id"), amount.alias("_take"))
    return pairs.join(gives, "from_station_id").join(takes, ["hour_of_day", "to_station_id"])


def transfer_plan(pairs: DataFrame, run_dir: str) -> DataFrame:
    """Transfers that result from always serving the nearest pair that still has bikes to move.

    A pair that is the nearest one left for both of its stations can be served
    at once, whatever happens elsewhere: no nearer pair touches either of them.
    So each pass serves all such pairs together, and the plan equals the one
    made pair by pair. Passes are written to ``run_dir``; ties go by station ids.
    """
    spark = pairs.sparkSession
    giver, taker = (Window.partitionBy("hour_of_day", c) for c in ("from_station_id", "to_station_id"))
    order = ["distance_m", "from_station_id", "to_station_id"]
    left, passes = pairs, []
    while True:
        served = (left.withColumn("_first", F.row_number().over(giver.orderBy(*order)) == 1)
                  .withColumn("_first", F.col("_first") & (F.row_number().over(taker.orderBy(*order)) == 1))
                  .withColumn("bikes", F.when(F.col("_first"), F.least("_give", "_take")))
                  .withColumn("_take", F.col("_take") - F.coalesce(F.sum("bikes").over(taker), F.lit(0)))
                  .withColumn("_give", F.col("_give") - F.coalesce(F.sum("bikes").over(giver), F.lit(0)))
                  .drop("_first"))
        passes.append(f"{run_dir}/pass={len(passes)}")
        served.write.parquet(passes[-1])
        left = spark.read.parquet(passes[-1]).where((F.col("_give") > 0) & (F.col("_take") > 0)).drop("bikes")
        if left.isEmpty():
            break
    return (spark.read.parquet(*passes).where("bikes is not null")
            .select("hour_of_day", "from_station_id", "to_station_id", "bikes", "distance_m"))
