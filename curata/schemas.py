"""Declared schemas of the dataset tables.

Every column is nullable and no key is enforced by storage; the jobs check keys
and NULLs themselves.  ``PARTITION_COLUMNS`` gives the declared layout used when
tables are written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TS = TimestampType()

LICENSES = _s(("license_id", INT), ("name", STR), ("url", STR), ("notes", STR))

DATASET_INFO = _s(
    ("dataset_id", INT),
    ("data_name", STR),
    ("task", STR),
    ("modality", STR),
    ("country", STR),
    ("source_type", STR),
    ("status", STR),
    ("is_public", BooleanType()),
    ("version", STR),
    ("contributor", STR),
    ("date_created", TS),
    ("license_id", INT),
    ("publish_uri", STR),
    ("description", STR),
)

SENSORS = _s(
    ("sensor_id", INT),
    ("type", STR),
    ("name", STR),
    ("intrinsics", ArrayType(DOUBLE)),
    ("extrinsics", ArrayType(DOUBLE)),
)

ASSETS = _s(
    ("asset_id", BIGINT),
    ("data_name", STR),
    ("filename", STR),
    ("uri", STR),
    ("source_type", STR),
    ("width", INT),
    ("height", INT),
    ("depth", INT),
    ("duration", DOUBLE),
    ("point_count", INT),
    ("sensor_id", ArrayType(INT)),
    ("frame_rate", DOUBLE),
    ("timestamp", TS),
    ("location", STR),
)

CATEGORIES = _s(("category_id", INT), ("name", STR), ("supercategory", STR), ("domain", STR))

BBOX2D = _s(("x", DOUBLE), ("y", DOUBLE), ("width", DOUBLE), ("height", DOUBLE), ("coord_sys", STR))
FILE_REF = _s(
    ("type", STR),
    ("file_name", STR),
    ("uri", STR),
    ("width", INT),
    ("height", INT),
    ("palette_format", STR),
)
BBOX3D = _s(
    ("center", ArrayType(DOUBLE)),
    ("size", ArrayType(DOUBLE)),
    ("rotation", ArrayType(DOUBLE)),
    ("coord_sys", STR),
)
POLYGON = _s(("points", ArrayType(ArrayType(DOUBLE))), ("coord_sys", STR))
KEYPOINTS = _s(("points", ArrayType(DOUBLE)), ("num_joints", INT), ("coord_sys", STR))
GEOMETRY = _s(
    ("bbox2d", BBOX2D),
    ("file_ref", FILE_REF),
    ("bbox3d", BBOX3D),
    ("polygon", POLYGON),
    ("keypoints", KEYPOINTS),
)

ANNOTATIONS = _s(
    ("annotation_id", STR),
    ("split_name", STR),
    ("asset_id", BIGINT),
    ("annotation_type", STR),
    ("category_id", INT),
    ("category_ids", ArrayType(INT)),
    ("geometry", GEOMETRY),
)

SPLITS = _s(
    ("dataset_id", INT),
    ("split_name", STR),
    ("asset_ids", ArrayType(BIGINT)),
    ("count", INT),
)

ANNOTATE_USER = _s(("user_id", STR), ("username", STR), ("role", STR), ("organization", STR))

IMPORT_USER = _s(
    ("username", STR),
    ("import_time", TS),
    ("last_updated_time", TS),
    ("dataset_name", STR),
)

CATEGORY_REMAP = _s(
    ("old_category_id", INT),
    ("new_category_id", INT),
    ("reason", STR),
    ("decided_at", TS),
)

MEDIA_OBJECTS = _s(("uri", STR), ("content", BinaryType()), ("last_modified", TS))

TABLE_SNAPSHOTS = _s(
    ("snapshot_id", BIGINT),
    ("parent_id", BIGINT),
    ("table_name", STR),
    ("branch", STR),
    ("committed_at", TS),
    ("operation", STR),
    ("added_records", BIGINT),
)

ASSET_BRANCHES = _s(
    ("branch", STR),
    ("asset_id", BIGINT),
    ("data_name", STR),
    ("filename", STR),
    ("uri", STR),
    ("location", STR),
    ("width", INT),
    ("height", INT),
)

SCHEMAS: dict[str, StructType] = {
    "licenses": LICENSES,
    "dataset_info": DATASET_INFO,
    "sensors": SENSORS,
    "assets": ASSETS,
    "categories": CATEGORIES,
    "annotations": ANNOTATIONS,
    "splits": SPLITS,
    "annotate_user": ANNOTATE_USER,
    "import_user": IMPORT_USER,
    "category_remap": CATEGORY_REMAP,
    "media_objects": MEDIA_OBJECTS,
    "table_snapshots": TABLE_SNAPSHOTS,
    "asset_branches": ASSET_BRANCHES,
}

# Declared partition column of each table; None means unpartitioned.
PARTITION_COLUMNS: dict[str, str | None] = {
    "licenses": None,
    "dataset_info": "data_name",
    "sensors": None,
    "assets": "data_name",
    "categories": "domain",
    "annotations": "annotation_type",
    "splits": "dataset_id",
    "annotate_user": None,
    "import_user": None,
    "category_remap": None,
    "media_objects": None,
    "table_snapshots": None,
    "asset_branches": "branch",
}

# The eight tables that make up a dataset store, in creation order.
DATASET_TABLES = (
    "licenses",
    "dataset_info",
    "sensors",
    "categories",
    "assets",
    "annotations",
    "annotate_user",
    "import_user",
)
