"""Labels in the COCO detection layout, which most training tools read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.functions.geometry import box_problems, polygon_problems, sound
from curata.operators.ids import number_rows
from curata.operators.images import PIXEL, RELATIVE, image_sizes, in_pixels
from curata.plans.media import entry_names
from curata.session import run_dir
from curata.sources.tables import read_table

SECTIONS = ("images", "annotations", "categories")


def coco_labels(annotations: DataFrame, assets: DataFrame, categories: DataFrame) -> DataFrame:
    """Boxes and polygons of images in pixels: annotation_id, image_id, category_id, bbox, segmentation.

    Left out are labels that cannot be drawn, whose class is unknown or whose
    asset is not in all its rows an image of one agreed size.  A label stored several times counts once.
    """
    box, polygon = F.col("geometry.bbox2d"), F.col("geometry.polygon")
    is_box = (F.col("annotation_type") == "bbox2d") & box.isNotNull() & sound(box_problems(box))
    is_polygon = (F.col("annotation_type") == "seg_poly") & polygon.points.isNotNull() & sound(polygon_problems(polygon))
    labels = annotations.where(is_box | is_polygon).distinct()
    labels = labels.join(categories.select("category_id").distinct(), "category_id", "left_semi")
    labels = labels.join(image_sizes(assets, F.lower("source_type") == "image"), "asset_id")

    system = F.when(is_box, box.coord_sys).otherwise(polygon.coord_sys)
    across, down = (lambda value, c=c: in_pixels(value, F.col("system"), F.col(c)) for c in ("image_width", "image_height"))
    labels = labels.withColumn("system", system).where(F.col("system").isin(PIXEL, RELATIVE))
    vertices = F.transform(polygon.points, lambda v: F.array(across(v[0]), down(v[1])))
    labels = labels.withColumn("vertices", F.when(is_polygon, vertices))
    xs, ys = F.transform("vertices", lambda v: v[0]), F.transform("vertices", lambda v: v[1])
    around = F.array(F.array_min(xs), F.array_min(ys), F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys))
    bbox = F.when(is_box, F.array(across(box.x), down(box.y), across(box.width), down(box.height))).otherwise(around)
    outline = F.when(is_polygon, F.array(F.flatten("vertices"))).otherwise(F.array().cast("array<array<double>>"))
    return labels.select("annotation_id", F.col("asset_id").alias("image_id"), "category_id", bbox.alias("bbox"), outline.alias("segmentation"))


def polygon_area(outline: Column) -> Column:
    """Area within a flat list of vertices, from the cross products of neighbours."""
    n = F.size(outline)
    products = F.transform(
        F.sequence(F.lit(0), n - 2, F.lit(2)),
        lambda k: outline[k] * outline[(k + 3) % n] - outline[(k + 2) % n] * outline[k + 1],
    )
    return F.abs(F.aggregate(products, F.lit(0.0), lambda total, product: total + product)) / 2


def image_records(labels: DataFrame, assets: DataFrame) -> DataFrame:
    """``image_id``, ``file_name``, ``width`` and ``height`` of every labelled image; no two share a file name."""
    held = assets.join(labels.select(F.col("image_id").alias("asset_id")).distinct(), "asset_id", "left_semi").groupBy("asset_id")
    stated = F.struct(F.coalesce("filename", F.lit("image")).alias("filename"), F.coalesce("uri", F.lit("")).alias("uri"))
    images = held.agg(F.min(stated).alias("file"), F.min("width").alias("width"), F.min("height").alias("height"))
    names = entry_names(images.select("asset_id", "file.*")).select("asset_id", F.col("entry_name").alias("file_name"))
    return images.join(names, "asset_id").select(F.col("asset_id").alias("image_id"), "file_name", "width", "height")


def write_coco(labels: DataFrame, assets: DataFrame, categories: DataFrame, out: str, most: int = 50_000) -> DataFrame:
    """Write labels as COCO documents and return them with the unique ``id`` each got.

    A document holds up to ``most`` labels, with the records of their images and
    classes beside them, so each can be read alone and none outgrows a task;
    an image with very many labels appears in several.  Ids hold across all documents.
    Each is the one file of a folder ``<out>/document=<n>``.  Without labels
    there is one document with empty lists.
    """
    labels = number_rows(labels, [F.col("image_id"), F.col("annotation_id")], 1, "id")
    dealt = labels.withColumn("document", F.floor((F.col("id") - 1) / most).cast("int"))
    area = F.when(F.size("segmentation") > 0, polygon_area(F.col("segmentation")[0])).otherwise(F.col("bbox")[2] * F.col("bbox")[3])
    images = dealt.select("document", "image_id").distinct().join(image_records(labels, assets), "image_id").withColumn("id", F.col("image_id"))
    classes = categories.groupBy("category_id").agg(F.min(F.struct("name", "supercategory")).alias("named"))
    classes = dealt.select("document", "category_id").distinct().join(classes, "category_id").select("document", F.col("category_id").cast("long").alias("id"), "named.*")
    records = {
        "images": images.select("document", "id", "file_name", "width", "height"),
        "annotations": dealt.select("document", "id", "image_id", "category_id", "bbox", "segmentation", area.alias("area"), F.lit(0).alias("iscrowd"), "annotation_id"),
        "categories": classes,
    }
    documents = dealt.select("document").union(labels.sparkSession.sql("SELECT 0")).distinct()
    lines = []
    for k, name in enumerate(SECTIONS):
        opening = ("{" if k == 0 else "],") + f'"{name}":['
        lines.append(documents.select("document", F.lit(2 * k).alias("section"), F.lit(0).cast("long").alias("id"), F.lit(opening).alias("text")))
        fields = [c for c in records[name].columns if c != "document"]
        lines.append(records[name].select("document", F.lit(2 * k + 1).alias("section"), "id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("text")))
    lines.append(documents.select("document", F.lit(2 * len(SECTIONS)), F.lit(0).cast("long"), F.lit("]}")))
    in_document = Window.partitionBy("document").orderBy("section", "id")
    follows = F.lag("section").over(in_document) == F.col("section")
    text = F.when(follows, F.concat(F.lit(","), "text")).otherwise(F.col("text"))
    reduce(DataFrame.union, lines).select("document", text.alias("text")).write.partitionBy("document").text(out)
    return labels


def export_coco_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the box and polygon labels of all images in the COCO layout; one row per label."""
    assets, categories = read_table(spark, root, "assets"), read_table(spark, root, "categories")
    labels = coco_labels(read_table(spark, root, "annotations"), assets, categories)
    return write_coco(labels, assets, categories, out or run_dir(spark, "export_coco_labels")).drop("id")
