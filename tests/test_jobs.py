"""Jobs without an exact answer, checked against exact counts, bounds and
round trips; streaming jobs checked across restarts."""

import json
import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from curata.plans import rows, sketches, tables
from curata.schemas import ANNOTATIONS, IMPORT_USER, TABLE_SNAPSHOTS
from curata.session import run_dir
from curata.streaming import jobs as streams
from curata.plans.snapshots import expire_versions
from curata.sources.tables import read_table

from .conftest import data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]


def assert_rows_within(df, original):
    """Every row of ``df`` is a row of ``original``, no more often than it occurs there."""
    from collections import Counter

    from .compare import norm

    have = Counter(tuple(norm(v) for v in r) for r in original.collect())
    got = Counter(tuple(norm(v) for v in r) for r in df.select(*original.columns).collect())
    assert not (got - have)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_ids_estimate_within_two_percent(spark, folder):
    con = duck_for(data_dir(folder))
    exact_ids, n = con.execute("SELECT count(DISTINCT annotation_id), count(*) FROM annotations").fetchone()
    row = sketches.approx_distinct_annotation_ids(spark, data_dir(folder)).collect()[0]
    assert row["n_rows"] == n
    assert abs(row["n_ids_estimate"] - exact_ids) <= 0.02 * exact_ids


@pytest.mark.parametrize("folder", FOLDERS)
def test_assets_per_category_estimate(spark, folder):
    con = duck_for(data_dir(folder))
    exact = {c: (n, a) for c, n, a in con.execute(
        "SELECT category_id, count(*), count(DISTINCT asset_id) FROM annotations GROUP BY 1").fetchall()}
    got = sketches.approx_distinct_assets_per_category(spark, data_dir(folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        n, a = exact[r["category_id"]]
        assert r["n_rows"] == n
        if a < 100:
            assert r["n_assets_estimate"] == a
        else:
            assert abs(r["n_assets_estimate"] - a) <= 0.05 * a


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bounds(spark, folder):
    con = duck_for(data_dir(folder))
    counts = sorted(c for (c,) in con.execute(
        "SELECT count(*) FROM annotations WHERE asset_id IS NOT NULL GROUP BY asset_id").fetchall())
    n = len(counts)
    got = {r["q"]: r["value"] for r in sketches.approx_annotations_per_asset_quantiles(spark, data_dir(folder)).collect()}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[q]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_bounds(spark, folder):
    con = duck_for(data_dir(folder))
    per_split = dict(con.execute("SELECT split_name, count(*) FROM annotations GROUP BY 1").fetchall())
    sample = sketches.sample_annotations_per_split(spark, data_dir(folder))
    kept = {r["split_name"]: r["n"] for r in sample.groupBy("split_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for split, n in per_split.items():
        k = kept.get(split, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, split
    original = spark.read.parquet(os.path.join(data_dir(folder), "annotations.parquet")).drop("geometry")
    assert_rows_within(sample, original)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_by_id_keeps_one_input_row_per_id(spark, folder):
    out = rows.dedup_annotations_by_id(spark, data_dir(folder))
    con = duck_for(data_dir(folder))
    n_ids = con.execute("SELECT count(*) FROM (SELECT DISTINCT annotation_id FROM annotations)").fetchone()[0]
    assert out.count() == n_ids
    assert out.select("annotation_id").distinct().count() == n_ids
    original = spark.read.parquet(os.path.join(data_dir(folder), "annotations.parquet")).drop("geometry")
    assert_rows_within(out, original)
    assert_rows_within(rows.dedup_by_key(out, ["annotation_id"]), out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_lines_export_parses_back_to_rows(spark, folder):
    lines = tables.export_json_lines(spark, data_dir(folder)).collect()
    con = duck_for(data_dir(folder))
    for table in tables.JSON_TABLES:
        got = [json.loads(r["line"]) for r in lines if r["table_name"] == table]
        n = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert len(got) == n
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        assert all(list(obj) == cols for obj in got)


# --- streaming --------------------------------------------------------------------------------------


def _split_files(spark, src, table, schema, folder, n):
    df = spark.read.schema(schema).parquet(os.path.join(src, f"{table}.parquet"))
    df = df.withColumn("_part", F.abs(F.hash(*[F.col(c) for c in df.columns if c != "geometry"])) % n)
    for i in range(n):
        part = df.where(F.col("_part") == i).drop("_part")
        tmp = tempfile.mkdtemp(prefix="part-")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(tmp, f), os.path.join(folder, f"{table}-{i}.parquet"))


def test_category_counts_survive_restart(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split_files(spark, data_dir("odd"), "annotations", ANNOTATIONS, src, 3)
    files = sorted(os.listdir(src))
    stage = tempfile.mkdtemp(prefix="stream-in-")
    out = run_dir(spark, "counts")
    shutil.copy(os.path.join(src, files[0]), stage)
    streams.category_counts_stream(spark, stage, out, files_per_trigger=1)
    for f in files[1:]:
        shutil.copy(os.path.join(src, f), stage)
    got = {r["category_id"]: (r["n_annotations"], r["n_assets"]) for r in streams.category_counts_stream(spark, stage, out, files_per_trigger=1).collect()}
    again = {r["category_id"]: (r["n_annotations"], r["n_assets"]) for r in streams.category_counts_stream(spark, stage, out).collect()}
    con = duck_for(data_dir("odd"))
    want = {c: (n, a) for c, n, a in con.execute(
        "SELECT category_id, count(*), count(DISTINCT asset_id) FROM annotations GROUP BY 1").fetchall()}
    assert got == want and again == want


def test_imports_per_day_counts_late_rows(spark):
    src = tempfile.mkdtemp(prefix="stream-imports-")
    _split_files(spark, data_dir("odd"), "import_user", IMPORT_USER, src, 4)
    out = run_dir(spark, "imports")
    got = {(r["dataset_name"], r["day"]): (r["n_imports"], r["n_users"]) for r in streams.imports_per_day_stream(spark, src, out, files_per_trigger=1).collect()}
    con = duck_for(data_dir("odd"))
    want = {(d, day): (n, u) for d, day, n, u in con.execute(
        "SELECT dataset_name, timezone('UTC', import_time)::DATE, count(*), count(DISTINCT username) FROM import_user GROUP BY 1, 2").fetchall()}
    assert got == want


def test_streamed_retention_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="stream-snaps-")
    _split_files(spark, data_dir("sf0.01"), "table_snapshots", TABLE_SNAPSHOTS, src, 5)
    out = run_dir(spark, "retention")
    got = {r["snapshot_id"]: r["expired"] for r in streams.snapshot_retention_stream(spark, src, out, files_per_trigger=1).collect()}
    snaps = spark.read.schema(TABLE_SNAPSHOTS).parquet(os.path.join(data_dir("sf0.01"), "table_snapshots.parquet"))
    want = {r["snapshot_id"]: r["expired"] for r in expire_versions(snaps).collect()}
    assert got == want


def _read_lines(folder):
    out = {}
    for d, _, files in os.walk(folder):
        for f in files:
            if f.startswith("part-"):
                parts = dict(seg.split("=", 1) for seg in os.path.relpath(d, folder).split(os.sep) if "=" in seg)
                key = (parts["data_name"], parts["table_name"])
                with open(os.path.join(d, f), encoding="utf-8") as fh:
                    out.setdefault(key, []).extend(json.loads(line) for line in fh)
    return out


def _leaf_values(obj, prefix=""):
    for k, v in obj.items():
        if isinstance(v, dict):
            yield from _leaf_values(v, prefix + k + ".")
        else:
            yield prefix + k, v


@pytest.mark.parametrize("folder", FOLDERS)
def test_density_outliers_follow_their_thresholds(spark, folder):
    out = sketches.annotation_density_outliers(spark, data_dir(folder)).collect()
    con = duck_for(data_dir(folder))
    counts = con.execute(
        """
        WITH c AS (SELECT asset_id, count(*) AS n FROM annotations WHERE asset_id IS NOT NULL GROUP BY 1),
        d AS (SELECT DISTINCT asset_id, data_name FROM assets WHERE asset_id IS NOT NULL AND data_name IS NOT NULL)
        SELECT d.data_name, c.asset_id, c.n FROM c JOIN d USING (asset_id)
        """
    ).fetchall()
    by_dataset = {}
    for name, asset, n in counts:
        by_dataset.setdefault(name, []).append((asset, n))
    thresholds = {r["data_name"]: r["dataset_threshold"] for r in out}
    for name, threshold in thresholds.items():
        values = sorted(n for _, n in by_dataset[name])
        ranks = [i + 1 for i, v in enumerate(values) if v == threshold]
        assert ranks and min(abs(r - 0.99 * len(values)) for r in ranks) <= 0.01 * len(values) + 1
        want = {a for a, n in by_dataset[name] if n > threshold}
        assert want == {r["asset_id"] for r in out if r["data_name"] == name}


@pytest.fixture
def new_york_session(spark):
    """Run in a session whose time zone is not UTC."""
    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    yield
    spark.conf.set(key, old)


@pytest.mark.parametrize("name", ["stream_category_counts", "stream_imports_per_day", "stream_snapshot_retention", "stream_ingest_annotations"])
def test_streams_over_folders_and_empty_tables(spark, name):
    job, tables = getattr(streams, name), ("annotations", "assets", "import_user", "table_snapshots")
    folders, empty = run_dir(spark, "folders"), run_dir(spark, "empty")
    for table in tables:
        rows = read_table(spark, data_dir("odd"), table)
        rows.repartition(3).write.parquet(f"{folders}/{table}.parquet")
        rows.where("false").write.parquet(f"{empty}/{table}.parquet")
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(job(spark, folders)) == key(job(spark, data_dir("odd")))
    assert job(spark, empty).count() == 0
