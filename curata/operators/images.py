"""Sizes of images, and labels in their pixels.

An asset may be held in several rows; its size counts only when all of them
agree on it.  Labels are stored either in pixels or relative to the image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIXEL, RELATIVE = "pixel", "relative"


def image_sizes(assets: DataFrame, where: Column | None = None) -> DataFrame:
    """``asset_id``, ``image_width`` and ``image_height`` of assets whose rows all state one size above 0.

    With ``where``, all rows must meet it too.  A NULL size or id is no size.
    """
    meets = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    good = meets & (F.col("width") > 0) & (F.col("height") > 0)
    sizes = assets.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.min("width").alias("image_width"),
        F.min("height").alias("image_height"),
        (
            F.every(F.coalesce(good, F.lit(False))) & (F.min("width") == F.max("width")) & (F.min("height") == F.max("height"))
        ).alias("_agreed"),
    )
    return sizes.where("_agreed").drop("_agreed")


def in_pixels(value: Column, coord_sys: Column, extent: Column) -> Column:
    """``value`` in pixels: relative ones times the image's ``extent``; NULL in any other system."""
    return F.when(coord_sys == PIXEL, value).when(coord_sys == RELATIVE, value * extent)
