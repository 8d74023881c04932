"""Run one job from the command line.

    python -m curata <job> <table root> [--store STORE_ROOT] [--prefix URI_PREFIX]
                     [--selection PATH] [--state FOLDER] [--out PATH] [--format parquet|json]
                     [--show N] [--conf KEY=VALUE ...]

The job's result is written to ``--out`` (Parquet by default) or shown.
Jobs that read media take ``--store``, the root of the object store; the
registration jobs append to the assets table under the table root.
``export_own_selection`` exports the annotations whose ids the Parquet table
``--selection`` holds, to the folder ``--state`` if given; ``import_delivery`` adds the tables under
``--selection`` to those under the root.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from curata.plans import (
    boxes, branches, captures, catalog, classes, coco, delivery, export, imports, media, quality, rows, sketches, snapshots, storage, tables, withdrawal,
)
from curata.sources.tables import read_tables
from curata.streaming import jobs as streams

# Jobs over a table root: job(spark, root).
TABLE_JOBS = {
    f.__name__: f
    for f in (
        catalog.annotation_type_mix_per_dataset, catalog.dataset_split_counts, catalog.category_frequency,
        catalog.sensor_usage, catalog.dataset_license_report, catalog.dataset_catalog_summary,
        catalog.assets_captured_per_month, catalog.collect_categories_per_asset, catalog.build_splits_table,
        catalog.category_name_collisions, catalog.assets_in_several_splits, catalog.split_leakage_by_uri,
        catalog.assets_without_annotations,
        storage.assets_missing_media, storage.masks_missing_media, storage.unreferenced_media_objects,
        storage.storage_bytes_per_dataset, storage.duplicate_media_content,
        quality.column_null_check, quality.key_uniqueness_report, quality.duplicate_annotation_ids,
        quality.null_leaf_profile, quality.null_profile_per_annotation_type, quality.drop_all_null_fields,
        quality.geometry_consistency_check, quality.geometry_value_check, quality.dangling_annotation_references,
        quality.validate_annotation_batch,
        sketches.approx_distinct_annotation_ids, sketches.approx_distinct_assets_per_category,
        sketches.approx_annotations_per_asset_quantiles, sketches.annotation_density_outliers,
        sketches.sample_annotations_per_split,
        rows.next_asset_id, rows.dedup_annotations_by_id, rows.dedup_assets_by_uri, rows.paginate_assets,
        rows.paginate_annotations, rows.compact_asset_ids, rows.apply_category_remap,
        rows.resolve_category_remap_chains,
        imports.import_activity_by_user, imports.imports_per_organization, imports.latest_import_per_dataset,
        imports.import_log_anomalies, imports.dedup_import_log,
        snapshots.expire_table_snapshots, snapshots.latest_snapshot_per_table, snapshots.snapshot_history_summary,
        snapshots.snapshot_lineage,
        branches.merge_two_versions, branches.branch_conflict_report, branches.propagate_branch_to_all,
        branches.branch_diff,
        export.export_annotation_subset, export.export_whole_split, export.extract_related_subset,
        export.extract_with_multilabel_edges, export.assets_of_selection, export.sensors_of_assets,
        export.export_per_dataset,
        tables.create_typed_tables, tables.scan_typed_tables, tables.export_json_lines,
        media.archive_manifest,
        boxes.boxes_outside_image, boxes.overlapping_boxes, classes.merge_duplicate_classes, coco.export_coco_labels,
        withdrawal.withdraw_license, captures.settle_asset_splits, captures.pair_pointclouds_with_images,
        streams.stream_category_counts, streams.stream_imports_per_day, streams.stream_snapshot_retention,
        streams.stream_ingest_annotations,
    )
}

# Jobs that also read the object store: job(spark, store_root, root).
STORE_JOBS = {
    f.__name__: f
    for f in (media.fetch_media_objects, media.pack_media_archives, media.export_annotation_subset_with_media)
}

# Jobs over the store alone or that register its objects in the assets table
# under the root: called with the store root, the root and --prefix.
REGISTER_JOBS = ("list_stored_media", "ingest_asset_batch", "replay_asset_batches")

# Jobs that take rows chosen or brought by the caller, from --selection.
OWN_ROWS_JOBS = ("export_own_selection", "import_delivery")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="curata", description="Run one curata job.")
    parser.add_argument("job", choices=sorted(set(TABLE_JOBS) | set(STORE_JOBS) | set(REGISTER_JOBS) | set(OWN_ROWS_JOBS)))
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--store", help="object store root, for jobs that read media")
    parser.add_argument("--prefix", default=media.RAW_PREFIX, help="object uri prefix for listing and registration")
    parser.add_argument("--selection", help="table of annotation ids to export, or folder of the tables to import")
    parser.add_argument("--state", help="folder of the export, or progress folder of a job that can be resumed")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--conf", action="append", default=[], help="KEY=VALUE session setting")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"curata-{args.job}")
    for pair in args.conf:
        key, value = pair.split("=", 1)
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    if (args.job in STORE_JOBS or args.job in REGISTER_JOBS or args.job == "export_own_selection") and not args.store:
        parser.error(f"{args.job} needs --store")
    if args.job in STORE_JOBS:
        result = STORE_JOBS[args.job](spark, args.store, args.root)
    elif args.job in OWN_ROWS_JOBS:
        if not args.selection or (args.job == "import_delivery" and not args.state):
            parser.error(f"{args.job} needs --selection" + (" and --state" if args.job == "import_delivery" else ""))
        if args.job == "export_own_selection":
            result = media.export_own_selection(spark, args.store, args.root, spark.read.parquet(args.selection), args.state)
        else:
            brought = read_tables(spark, args.selection, ("assets", "annotations"))
            result = delivery.import_delivery(spark, brought["assets"], brought["annotations"], args.root, args.state)
    elif args.job == "list_stored_media":
        result = media.list_stored_media(spark, args.store, args.prefix)
    elif args.job == "ingest_asset_batch":
        result = media.ingest_asset_batch(spark, args.store, args.root, args.prefix)
    elif args.job == "replay_asset_batches":
        if not args.state:
            parser.error("replay_asset_batches needs --state")
        result = media.replay_asset_batches(spark, args.store, args.root, args.state, args.prefix)
    else:
        result = TABLE_JOBS[args.job](spark, args.root)

    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
