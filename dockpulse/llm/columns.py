"""Column expressions and storage steps that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def whole_text(text: Column) -> Column:
    """The text, a missing one as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is.

    ``lower`` is fast and right for pure ASCII; elsewhere it would also change
    accented letters.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def stage(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` once into the run's shared folder and read it back.

    This cuts the lineage at a table that every executor can read, so losing an
    executor never sends the job back to the raw texts.
    """
    path = f"{run_dir}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
