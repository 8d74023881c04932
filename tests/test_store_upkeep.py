"""Jobs that change or export the store, on small rows made up for the tests."""

import itertools
import json
import os
import random
import tempfile
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curata.operators.groups import linked_groups
from curata.operators.nearest import pair_nearest
from curata.operators.shards import deal_evenly
from curata.plans import boxes, captures, classes, coco, delivery, withdrawal
from curata.schemas import SCHEMAS
from curata.session import local_path, run_dir
from curata.sources.media import pack_archives
from curata.sources.steps import finished, run_once
from curata.sources.tables import read_table, read_tables, write_table

from .conftest import data_dir


def table(spark, name, rows):
    """Rows of the named table; fields left out are NULL."""
    return spark.createDataFrame([{**dict.fromkeys(SCHEMAS[name].fieldNames()), **row} for row in rows], SCHEMAS[name])


def box(x, y, width, height, coord_sys="pixel"):
    return {"bbox2d": {"x": x, "y": y, "width": width, "height": height, "coord_sys": coord_sys}}


# --- boxes ------------------------------------------------------------------------


def test_overlaps_equal_comparing_all_pairs_on_a_crowded_asset(spark):
    r = random.Random(1)
    rows = []
    for k in range(1500):
        size = 4.0 ** r.uniform(-2, 5)
        base = (r.uniform(-50, 500), r.uniform(-50, 500), size, size * r.uniform(0.2, 3))
        for copy in range(r.choice([1, 1, 2])):
            near = [v + copy * r.uniform(-0.3, 0.3) * size for v in base[:2]] + [v * (1 + copy * r.uniform(-0.3, 0.5)) for v in base[2:]]
            rows.append((1 if k % 10 else 2, f"b{k // 2}", r.choice([None, 1, 2]), *map(float, near)))
    rows += [(1, "edge", 1, 0.0, 0.0, 4.0, 16.0), (1, "edge", 1, 2.0, 0.0, 4.0, 16.0), (1, "edge", 1, 0.0, 0.0, 8.0, 16.0), (1, "flat", 1, 0.0, 0.0, 0.0, 9.0)]
    wanted = Counter()
    for a, b in itertools.combinations(rows, 2):
        across = min(a[3] + a[5], b[3] + b[5]) - max(a[3], b[3])
        down = min(a[4] + a[6], b[4] + b[6]) - max(a[4], b[4])
        common = max(across, 0) * max(down, 0)
        if a[0] == b[0] and common and common / (a[5] * a[6] + b[5] * b[6] - common) >= 0.5:
            wanted[(a[0], *sorted((a[1], b[1])), a[2] is not None and a[2] == b[2])] += 1
    frame = spark.createDataFrame(rows, "asset_id long, annotation_id string, category_id int, x double, y double, width double, height double")
    found = boxes.overlapping_pairs(frame)
    assert Counter(tuple(row)[:4] for row in found.collect()) == wanted and len(wanted) > 300


def test_boxes_need_one_agreed_image_size(spark):
    sizes = [(1, 100, 50), (1, 100, 50), (2, 100, 50), (2, 100, 60), (3, None, 50), (4, 0, 9), (5, 10, 10)]
    assets = table(spark, "assets", [{"asset_id": i, "width": w, "height": h} for i, w, h in sizes])
    root = run_dir(spark, "boxes-test")
    write_table(assets, root, "assets")
    labels = [(i, box(-10.0, 0.0, 40.0, 80.0)) for i in (1, 2, 3, 4, 6, None)] + [(9, box(0.5, 0.5, 1.0, 0.5, "relative")), (5, box(0.0, 0.0, 10.0, 10.0)), (1, box(-1.0, 0.0, 1.0, 1.0, None))]
    write_table(table(spark, "annotations", [{"annotation_id": str(k), "asset_id": i, "annotation_type": "bbox2d", "geometry": g} for k, (i, g) in enumerate(labels)]), root, "annotations")
    found = {r["annotation_id"]: (r["sides"], round(r["share_inside"], 6)) for r in boxes.boxes_outside_image(spark, root).collect()}
    assert found == {"0": (["bottom", "left"], round(0.75 * 50 / 80, 6)), "6": (["right"], 0.5)}


# --- groups and classes -----------------------------------------------------------


def test_groups_follow_chains_and_hot_values(spark):
    r = random.Random(2)
    pairs = [(k, f"v{k // 2}") for k in range(40)] + [(k + 1, f"v{k // 2}") for k in range(1, 39, 2)]  # one chain
    pairs += [(100 + k, "hot") for k in range(500)] + [(r.randrange(700, 900), f"w{r.randrange(150)}") for _ in range(150)] + [(None, "hot"), (7, None)]
    kept = {m: m for m, v in pairs if m is not None and v is not None}
    changed = True
    while changed:
        lowest = {}
        for m, v in pairs:
            if m in kept and v is not None:
                lowest[v] = min(lowest.get(v, m), kept[m])
        nearer = {m: min([kept[m]] + [lowest[v] for n, v in pairs if n == m and v is not None]) for m in kept}
        changed, kept = nearer != kept, nearer
    found = linked_groups(spark.createDataFrame(pairs, "id int, name string"), "id", "name").collect()
    assert {r["id"]: r["kept"] for r in found} == kept


def test_merged_classes_stay_merged(spark):
    root = data_dir("odd")
    out = run_dir(spark, "classes-test")
    first = classes.merge_duplicate_classes(spark, root, out).collect()
    kept = {r["category_id"]: r["kept_category_id"] for r in first}
    assert any(old != new for old, new in kept.items())
    of = lambda i: kept.get(i, i)
    relabelled = lambda r: (r["annotation_id"], of(r["category_id"]), r["category_ids"] and [of(i) for i in r["category_ids"]])
    columns = ["annotation_id", "category_id", "category_ids"]
    before, after = (read_table(spark, where, "annotations").select(*columns).collect() for where in (root, out))
    assert Counter(map(repr, map(relabelled, before))) == Counter(repr(tuple(r)) for r in after)
    again = classes.merge_duplicate_classes(spark, out).collect()
    assert all(r["category_id"] == r["kept_category_id"] for r in again) and {r["category_id"] for r in again} == set(kept.values())


# --- withdrawal -------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_what_remains_after_a_withdrawal_loses_nothing(spark, folder):
    root, out = data_dir(folder), run_dir(spark, "withdrawal-test")
    removed = {r["table_name"]: r["n"] for r in withdrawal.withdraw_license(spark, root, out=out).groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    names = ("dataset_info", "assets", "annotations", "media_objects")
    old, new = read_tables(spark, root, names), read_tables(spark, out, names)
    assert all(old[n].count() - new[n].count() == removed.get(n, 0) for n in names)
    for rows, key, held, held_key in (
        (new["annotations"], "asset_id", "assets", "asset_id"),
        (new["annotations"], withdrawal.MASK_URI, "media_objects", "uri"),
        (new["assets"], "uri", "media_objects", "uri"),
    ):
        keys = rows.select(F.col(key).alias(held_key)).distinct()
        lost = keys.join(old[held], held_key, "left_semi").join(new[held], held_key, "left_anti")
        assert lost.count() == 0


# --- COCO -------------------------------------------------------------------------


def read_documents(out):
    documents = []
    for name in sorted(os.listdir(local_path(out))):
        if name.startswith("document="):
            folder = os.path.join(local_path(out), name)
            (file,) = [f for f in os.listdir(folder) if f.startswith("part-")]
            documents.append(json.load(open(os.path.join(folder, file), encoding="utf-8")))
    return documents


def test_coco_documents_hold_every_label_once(spark):
    root, out = data_dir("odd"), run_dir(spark, "coco-test")
    tables = read_tables(spark, root, ("annotations", "assets", "categories"))
    labels = coco.coco_labels(tables["annotations"], tables["assets"], tables["categories"])
    wanted = coco.write_coco(labels, tables["assets"], tables["categories"], out, most=700).collect()
    documents = read_documents(out)
    assert len(documents) == -(-len(wanted) // 700) > 3
    found, files = [], {}
    for document in documents:
        images, names = ({r["id"]: r for r in document[part]} for part in ("images", "categories"))
        assert len(images) == len(document["images"]) and len(names) == len(document["categories"])
        assert set(images) == {a["image_id"] for a in document["annotations"]} and set(names) == {a["category_id"] for a in document["annotations"]}
        files |= {i: r["file_name"] for i, r in images.items()}
        found += document["annotations"]
    assert len(set(files.values())) == len(files)
    key = lambda r: (r["id"], r["annotation_id"], r["image_id"], r["category_id"], tuple(r["bbox"]), str(r["segmentation"]))
    assert sorted(map(key, found), key=str) == sorted(map(key, wanted), key=str) and len({a["id"] for a in found}) == len(found)


def test_coco_area_and_empty_export(spark):
    corners = [0.0, 0.0, 4.0, 0.0, 4.0, 3.0, 2.0, 1.0]
    assert spark.createDataFrame([(corners,)], "p array<double>").select(coco.polygon_area(F.col("p"))).first()[0] == 5.0
    out = run_dir(spark, "coco-test")
    tables = read_tables(spark, data_dir("odd"), ("annotations", "assets", "categories"))
    coco.write_coco(coco.coco_labels(tables["annotations"].where("false"), tables["assets"], tables["categories"]), tables["assets"], tables["categories"], out)
    assert read_documents(out) == [{"images": [], "annotations": [], "categories": []}]


# --- deliveries -------------------------------------------------------------------


@pytest.fixture()
def delivered(spark):
    """A store of two assets and a delivery that knows one of them."""
    store = run_dir(spark, "store-test")
    write_table(table(spark, "assets", [{"asset_id": 7, "uri": "s3a://b/known"}, {"asset_id": 9, "uri": "s3a://b/other"}]), store, "assets")
    write_table(table(spark, "annotations", [{"annotation_id": "old", "asset_id": 7}]), store, "annotations")
    uris = [(1, "known"), (2, "x"), (2, "x"), (3, "x"), (4, "y"), (5, "y"), (5, "z"), (6, None), (None, "n"), (7, "w")]
    assets = table(spark, "assets", [{"asset_id": i, "uri": u and f"s3a://b/{u}", "filename": f"{i}.png"} for i, u in uris])
    labels = [{"annotation_id": f"a{k}", "asset_id": i, "geometry": box(float("nan"), 0.0, 1.0, 1.0)} for k, i in enumerate([1, 2, 3, 5, 7, 7, None])]
    return store, assets, table(spark, "annotations", labels + labels[:2])


def check_delivery(spark, store, out, report):
    found = {r["local_asset_id"]: tuple(r)[1:] for r in report.collect()}
    ids = {r["uri"]: r["asset_id"] for r in read_table(spark, store, "assets").collect()}
    assert read_table(spark, store, "assets").count() == 5 and sorted(ids.values()) == [7, 9, 10, 11, 12]
    status = {1: ("known", "known", 1), 2: ("x", "new", 1), 3: ("x", "new", 1), 4: ("y", "new", 0), 7: ("w", "new", 2)}
    assert found == {i: (f"s3a://b/{u}", s, ids[f"s3a://b/{u}"], n) for i, (u, s, n) in status.items()} | {5: (None, "rejected", None, 1), 6: (None, "rejected", None, 0)}
    labels = Counter((r["annotation_id"], r["asset_id"]) for r in read_table(spark, store, "annotations").collect())
    x, w = ids["s3a://b/x"], ids["s3a://b/w"]
    assert labels == Counter([("old", 7), ("a0", 7), ("a1", x), ("a2", x), ("a4", w), ("a5", w)])
    assert finished(spark, f"{out}/quarantine/assets").count() == 4 and finished(spark, f"{out}/quarantine/annotations").count() == 2


def test_delivery_is_imported_once(spark, delivered):
    store, assets, annotations = delivered
    out = run_dir(spark, "delivery-test")
    for _ in range(2):
        check_delivery(spark, store, out, delivery.import_delivery(spark, assets, annotations, store, out))


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_delivery_stopped_between_tables_is_completed(spark, delivered, monkeypatch, writes):
    store, assets, annotations = delivered
    out = run_dir(spark, "delivery-test")
    done = []

    def stop(df, root, name, **how):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(write_table(df, root, name, **how))

    monkeypatch.setattr(delivery, "write_table", stop)
    if writes < 2:
        with pytest.raises(KeyboardInterrupt):
            delivery.import_delivery(spark, assets, annotations, store, out)
    else:
        monkeypatch.setattr(delivery, "run_once", lambda spark, path, build: run_once(spark, path, build) if "quarantine" not in path else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            delivery.import_delivery(spark, assets, annotations, store, out)
    monkeypatch.undo()
    check_delivery(spark, store, out, delivery.import_delivery(spark, assets, annotations, store, out))


def test_a_half_written_step_is_written_again(spark):
    path = run_dir(spark, "steps-test")
    spark.range(3).write.parquet(f"{path}/try-1")
    os.remove(os.path.join(local_path(path), "try-1", "_SUCCESS"))
    assert finished(spark, path) is None
    assert run_once(spark, path, lambda: spark.range(5)).count() == 5
    assert run_once(spark, path, lambda: spark.range(9)).count() == 5


# --- media ------------------------------------------------------------------------


def test_rows_are_dealt_by_size(spark):
    r = random.Random(3)
    sizes = [r.choice([0, 1, 50, 1000]) for _ in range(800)] + [20_000, None]
    rows = spark.createDataFrame([(k, s) for k, s in enumerate(sizes)], "k int, size long").repartition(7)
    dealt = deal_evenly(rows, "size", ["k"], most=30_000, least_parts=5).groupBy(F.spark_partition_id().alias("p")).agg(F.sum("size").alias("n"), F.max("size").alias("largest"), F.min("k").alias("a"), F.max("k").alias("b"), F.count("*").alias("rows")).collect()
    total = sum(s or 0 for s in sizes)
    parts = max(5, -(-total // 30_000))
    assert sum(d["rows"] for d in dealt) == len(sizes) and all((d["n"] or 0) <= total / parts + (d["largest"] or 0) for d in dealt)
    assert all(d["b"] - d["a"] + 1 == d["rows"] for d in dealt)
    assert deal_evenly(rows.where("false"), "size", ["k"], 10).count() == 0


def test_an_unreadable_object_does_not_stop_packing(spark):
    root, out = tempfile.mkdtemp(prefix="odd-store-"), tempfile.mkdtemp(prefix="odd-zips-")
    os.mkdir(os.path.join(root, "b"))
    for name in "ac":
        open(os.path.join(root, "b", name), "w").write(name * 9)
    os.symlink("/proc/self/mem", os.path.join(root, "b", "broken"))  # a regular file that gives an error when read
    entries = spark.createDataFrame([(n, k, f"s3a://b/{n}") for k, n in enumerate(["a", "broken", "c", "gone"])], "entry_name string, asset_id long, uri string")
    report = {r["entry_name"]: r["status"] for r in pack_archives(entries.coalesce(1), root, out, shards=1).collect()}
    assert report == {"a": "packed", "broken": "failed", "c": "packed", "gone": "missing"}
    (archive,) = os.listdir(out)
    with zipfile.ZipFile(os.path.join(out, archive)) as packed:
        assert packed.testzip() is None and {n: packed.read(n) for n in packed.namelist()} == {"a": b"a" * 9, "c": b"c" * 9}


# --- captures and splits ----------------------------------------------------------


@pytest.mark.parametrize("slot", [10_000_000, 10**12])
def test_nearest_rows_equal_comparing_all(spark, slot):
    r = random.Random(12)
    asked = [(r.choice("aaab"), r.randint(0, 400), k) for k in range(300)] + [("c", 5, 300), (None, 5, 301), ("a", None, 302)]
    offered = [(r.choice("aaab"), r.randint(0, 100) * r.choice([1, 4]), k) for k in range(60)] + [("d", 5, 60), (None, 5, 61), ("a", None, 62)]
    frames = [
        spark.createDataFrame(rows, "key string, s long, id long").select("key", F.timestamp_seconds("s").alias("at"), "id") for rows in (asked, offered)
    ]
    found = pair_nearest(*frames, "key", "at", "id", slot).select("id", "nearest_id", F.unix_seconds("nearest_at")).collect()
    wanted = []
    for key, s, k in asked:
        near = [(abs(t - s), t, i) for other, t, i in offered if None not in (key, s, t) and other == key]
        wanted.append((k, *(min(near)[:0:-1] if near else (None, None))))
    assert sorted(map(tuple, found)) == wanted


def test_settled_splits_stay(spark, tmp_path):
    uris = [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, None), (5, None), (2, "b")]
    labels = [(1, "train"), (2, " Valid"), (2, "test"), (2, None), (3, "trainval"), (4, "TEST"), (4, "train"), (4, "train"), (9, "old"), (None, "val")]
    root, out, again = (str(tmp_path / name) for name in ("in", "out", "again"))
    for folder in (root, out):
        write_table(table(spark, "assets", [{"asset_id": i, "uri": u} for i, u in uris]), folder, "assets")
    write_table(table(spark, "annotations", [{"asset_id": i, "split_name": s} for i, s in labels]), root, "annotations")
    found = captures.settle_asset_splits(spark, root, out).collect()
    assert sorted(map(tuple, found)) == [(1, "test", 1), (2, "test", 2), (3, "undef", 1), (4, "train", 1), (5, "undef", 0)]
    written = Counter((x["asset_id"], x["split_name"]) for x in read_table(spark, out, "annotations").collect())
    assert written == {(1, "test"): 1, (2, "test"): 3, (3, "undef"): 1, (4, "train"): 3, (9, "old"): 1, (None, "val"): 1}
    assert all(x["n_relabelled"] == 0 for x in captures.settle_asset_splits(spark, out, again).collect())
