"""Expressions over the ``geometry`` tagged union of annotations.

``geometry`` is a struct with one member per annotation type; the member named
by ``annotation_type`` is set and the others are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annotation type -> the geometry member it must fill.
EXPECTED_MEMBER = {
    "bbox2d": "bbox2d",
    "seg_mask": "file_ref",
    "bbox3d": "bbox3d",
    "seg_poly": "polygon",
    "keypoints": "keypoints",
}

MEMBERS = ("bbox2d", "file_ref", "bbox3d", "polygon", "keypoints")

SPLIT_NAMES = ("train", "val", "test", "undef")


def members_set(geometry: Column) -> Column:
    """Ascending names of the non-NULL members; empty when none or geometry is NULL."""
    names = [F.when(geometry.getField(m).isNotNull(), F.lit(m)) for m in MEMBERS]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def expected_member(annotation_type: Column) -> Column:
    """The expected member's name, NULL for a type that is not one of the five."""
    expr = None
    for t, m in EXPECTED_MEMBER.items():
        expr = (F.when if expr is None else expr.when)(annotation_type == F.lit(t), F.lit(m))
    return expr


def geometry_matches(annotation_type: Column, geometry: Column) -> Column:
    """True when geometry is set, its expected member is set and no other member is.

    NULL for a type that is not one of the five.
    """
    expr = None
    for t, m in EXPECTED_MEMBER.items():
        ok = geometry.isNotNull() & geometry.getField(m).isNotNull()
        for other in MEMBERS:
            if other != m:
                ok = ok & geometry.getField(other).isNull()
        expr = (F.when if expr is None else expr.when)(annotation_type == F.lit(t), ok)
    return expr


def known_type(annotation_type: Column) -> Column:
    return annotation_type.isin(*EXPECTED_MEMBER.keys())


def known_split(split_name: Column) -> Column:
    return split_name.isin(*SPLIT_NAMES)


def box_problems(box: Column) -> list[Column]:
    """``bbox_nan`` and ``bbox_negative_size`` where they apply to a 2-D box, else NULL."""
    nan = F.lit(False)
    for name in ("x", "y", "width", "height"):
        nan = nan | F.coalesce(F.isnan(box.getField(name)), F.lit(False))
    negative = (box.getField("width") < 0) | (box.getField("height") < 0)
    return [
        F.when(box.isNotNull() & nan, F.lit("bbox_nan")),
        F.when(box.isNotNull() & negative, F.lit("bbox_negative_size")),
    ]


def polygon_problems(polygon: Column) -> list[Column]:
    """``polygon_too_few_points`` and ``polygon_bad_vertex`` where they apply, else NULL."""
    points = polygon.getField("points")
    return [
        F.when(points.isNotNull() & (F.size(points) < 3), F.lit("polygon_too_few_points")),
        F.when(points.isNotNull() & F.exists(points, lambda v: F.coalesce(F.size(v), F.lit(-1)) != 2), F.lit("polygon_bad_vertex")),
    ]


def sound(problems: list[Column]) -> Column:
    """Whether none of the problems applies."""
    return F.coalesce(*problems).isNull()
