from pyspark.sql import functions as F

from dockpulse.functions.rounding import half_up_ratio, mean_of_rounded, percent, signed_half_up_ratio


def test_exact_half_up(spark):
    row = spark.range(1).select(
        percent(F.lit(23), F.lit(160), 2).alias("a"),
        half_up_ratio(F.lit(201), F.lit(200), 2).alias("b"),
        signed_half_up_ratio(F.lit(-5), F.lit(2), 0).alias("c"),
        half_up_ratio(F.lit(1), F.lit(0), 2).alias("d"),
    ).collect()[0]
    assert (row.a, row.b, row.c, row.d) == (14.38, 1.01, -3.0, None)


def test_mean_of_rounded_values(spark):
    df = spark.createDataFrame([(15.1,), (15.2,)], "x double")
    assert df.agg(mean_of_rounded("x", 1, 1).alias("m")).collect()[0].m == 15.2
