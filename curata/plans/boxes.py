"""Checks of 2-D boxes against their images and against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.geometry import box_problems, sound
from curata.operators.images import PIXEL, RELATIVE, image_sizes, in_pixels
from curata.session import materialize
from curata.sources.tables import read_table

#: How far a box may pass an edge of its image before it counts.
TOLERANCE = 0.000001

BOX = "geometry.bbox2d"


def _measurable() -> Column:
    """Whether the row has a 2-D box that can be drawn, in a known coordinate system."""
    box = F.col(BOX)
    return sound(box_problems(box)) & box.coord_sys.isin(PIXEL, RELATIVE)


def _inside(start: Column, length: Column, extent: Column) -> Column:
    """Share of an interval that lies between 0 and ``extent``; a point lies inside or not."""
    overlap = F.greatest(F.least(start + length, extent) - F.greatest(start, F.lit(0.0)), F.lit(0.0))
    point = F.when((start >= 0) & (start <= extent), 1.0).otherwise(0.0)
    return F.when(length > 0, F.least(overlap / F.when(length > 0, length), F.lit(1.0))).otherwise(point)


def boxes_outside_image(spark: SparkSession, root: str) -> DataFrame:
    """2-D boxes that reach beyond their image, with the sides they cross.

    Relative boxes are held against a span of 0 to 1, pixel boxes against the
    size of their asset; without one agreed size they are left out, as are
    boxes that cannot be drawn.  Returns annotation_id, asset_id, sides and
    share_inside, the part of the box's area within the image; every row
    counts, repeated ones too.
    """
    boxes = read_table(spark, root, "annotations").where(_measurable()).select("annotation_id", "asset_id", f"{BOX}.*")
    sized = boxes.join(image_sizes(read_table(spark, root, "assets")), "asset_id", "left")
    relative = F.col("coord_sys") == RELATIVE
    width, height = (F.when(relative, 1.0).otherwise(F.col(c).cast("double")) for c in ("image_width", "image_height"))
    crossed = F.array(
        F.when(F.col("y") + F.col("height") > height + TOLERANCE, F.lit("bottom")),
        F.when(F.col("x") < -TOLERANCE, F.lit("left")),
        F.when(F.col("x") + F.col("width") > width + TOLERANCE, F.lit("right")),
        F.when(F.col("y") < -TOLERANCE, F.lit("top")),
    )
    share = _inside(F.col("x"), F.col("width"), width) * _inside(F.col("y"), F.col("height"), height)
    found = sized.where(relative | F.col("image_width").isNotNull()).select(
        "annotation_id", "asset_id", F.filter(crossed, lambda side: side.isNotNull()).alias("sides"), share.alias("share_inside")
    )
    return found.where(F.size("sides") > 0)


def pixel_boxes(annotations: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct drawable 2-D boxes in pixels: asset_id, annotation_id, category_id, x, y, width, height.

    Relative boxes need the size of their asset and are left out without it.
    """
    boxes = annotations.where(
        F.col("annotation_id").isNotNull() & F.col("asset_id").isNotNull() & _measurable()
    ).distinct()
    boxes = boxes.select("asset_id", "annotation_id", "category_id", F.col(BOX).alias("box"))
    sized = boxes.join(image_sizes(assets), "asset_id", "left")
    extent = {"x": "image_width", "width": "image_width", "y": "image_height", "height": "image_height"}
    in_image = [in_pixels(F.col("box")[c], F.col("box.coord_sys"), F.col(e)).alias(c) for c, e in extent.items()]
    return sized.select("asset_id", "annotation_id", "category_id", *in_image).dropna(subset=list(extent))


def _levels(length: Column) -> Column:
    """Grid levels (powers of 4) at which a box of this length can meet its partners.

    Its own level, and the next one if a box up to twice as long belongs there.
    """
    own = F.floor(F.log(length) / F.log(F.lit(4.0))).cast("int")
    above = F.when(length * 2.001 >= F.pow(F.lit(4.0), own + 1), F.array(own, own + 1))
    return F.coalesce(above, F.array(own))


def _cells(start: Column, length: Column, level: Column) -> Column:
    """Cells that may hold the upper left corner of an overlap with a partner.

    Boxes that overlap by half start at most half a length apart, so there are
    two cells at most.
    """
    size = F.pow(F.lit(4.0), level) * 2
    return F.array_distinct(F.array(F.floor(start / size), F.floor((start + length * 0.501) / size)))


def overlapping_pairs(boxes: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of boxes on one asset whose common area is at least ``least`` of the area both cover.

    ``boxes`` as from :func:`pixel_boxes`; ``least`` is 0.5 or more.  Boxes that
    overlap so much are alike in size and place.  Each is filed under the few
    cells of a grid of its size where such a partner can be, and only boxes of
    one cell are compared, so an asset with very many boxes is spread over its
    cells.  A pair counts in the one cell that holds the corner of its overlap.
    """
    if least < 0.5:
        raise ValueError("boxes that overlap by less than half can lie in cells that do not meet")
    solid = boxes.where("width > 0 AND height > 0").withColumn("row", F.monotonically_increasing_id())
    # Written once, so that the numbers that tell equal boxes apart stay the same.
    solid = materialize(solid, "boxes")
    filed = solid
    for axis, start, length in (("h", "x", "width"), ("v", "y", "height")):
        own = F.floor(F.log(F.col(length)) / F.log(F.lit(4.0))).cast("int").alias(f"own_{axis}")
        filed = filed.select("*", own, F.explode(_levels(F.col(length))).alias(f"level_{axis}"))
        filed = filed.select("*", F.explode(_cells(F.col(start), F.col(length), F.col(f"level_{axis}"))).alias(f"cell_{axis}"))
    keys = ["asset_id", "level_h", "level_v", "cell_h", "cell_v"]
    one, other = (filed.select(*keys, F.struct(*[c for c in filed.columns if c not in keys]).alias(side)) for side in ("a", "b"))
    a, b = F.col("a"), F.col("b")
    first = (a.annotation_id < b.annotation_id) | ((a.annotation_id == b.annotation_id) & (a.row < b.row))
    here = F.lit(True)
    for axis, start in (("h", "x"), ("v", "y")):
        corner = F.floor(F.greatest(a[start], b[start]) / (F.pow(F.lit(4.0), F.col(f"level_{axis}")) * 2))
        here = here & (F.col(f"level_{axis}") == F.greatest(a[f"own_{axis}"], b[f"own_{axis}"])) & (F.col(f"cell_{axis}") == corner)
    common = F.lit(1.0)
    for start, length in (("x", "width"), ("y", "height")):
        ends = F.least(a[start] + a[length], b[start] + b[length])
        common = common * F.greatest(ends - F.greatest(a[start], b[start]), F.lit(0.0))
    overlap = common / (a.width * a.height + b.width * b.height - common)
    pairs = one.join(other, keys).where(first & here & (overlap >= least))
    return pairs.select(
        "asset_id",
        a.annotation_id.alias("first_id"),
        b.annotation_id.alias("second_id"),
        F.coalesce(a.category_id == b.category_id, F.lit(False)).alias("same_category"),
        overlap.alias("overlap"),
    )


def overlapping_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of 2-D boxes on one asset that overlap by half or more: objects labelled twice."""
    return overlapping_pairs(pixel_boxes(read_table(spark, root, "annotations"), read_table(spark, root, "assets")))
