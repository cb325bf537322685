"""Helpers for whole DataFrames that every kind of operator uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def computed_once(frame: DataFrame) -> DataFrame:
    """The same rows, out of reach of filters that are added later.

    Spark moves a filter towards the scan by copying the expressions it needs
    into it. Where these loop over an array, the array would be built again for
    every element; where they parse a message, it would be parsed again for every
    field. No filter moves past this one-row explode.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in frame.columns])
    return frame.select(F.explode_outer(F.array(row)).alias("_row")).select("_row.*")
