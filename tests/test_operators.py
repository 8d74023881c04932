"""Operators checked against brute-force versions on small rows built here,
odd rows included (NULL keys, empty arrays, repeated rows, cycles)."""

import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from curata.operators.ids import number_rows
from curata.operators.links import follow_links
from curata.operators.nulls import drop_null_fields, null_profile
from curata.session import run_dir
from curata.sources.tables import conform, read_table, write_table


# --- gapless numbering ---------------------------------------------------------------


@pytest.fixture
def many_partitions(spark):
    """Keep small test data in many partitions, as large data would be."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_number_rows_is_gapless_and_ordered(spark, parts, many_partitions):
    rnd = random.Random(parts)
    keys = [rnd.choice([None, *range(40)]) for _ in range(300)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int").repartition(parts)
    numbered = number_rows(df, [F.asc_nulls_first("k")], 10, "rid")
    if parts > 1:
        assert numbered.rdd.getNumPartitions() > 1
    out = numbered.collect()
    ids = sorted(r["rid"] for r in out)
    assert ids == list(range(10, 310))
    ordered = sorted(out, key=lambda r: r["rid"])
    seen = [(-1 if r["k"] is None else r["k"]) for r in ordered]
    assert seen == sorted(seen)


# --- link chains -------------------------------------------------------------------------


def brute_walk(links: dict, node):
    seen, cur, hops = {node}, node, 0
    while cur in links:
        nxt = links[cur]
        if nxt in seen:
            return "cycle", None, None
        seen.add(nxt)
        cur, hops = nxt, hops + 1
    return "end", cur, hops


def test_follow_links_matches_brute_force(spark):
    rnd = random.Random(7)
    nodes = list(range(60))
    links = {n: rnd.choice(nodes) for n in nodes if rnd.random() < 0.8}
    links[5] = 5  # a self-loop
    rows = [(n, links.get(n), "end", n, 0) for n in nodes]
    df = spark.createDataFrame(rows, "node bigint, next bigint, t_status string, t_value bigint, t_hops bigint")
    got = {r["node"]: (r["status"], r["value"], r["hops"]) for r in follow_links(df).collect()}
    for n in nodes:
        assert got[n] == brute_walk(links, n), n


# --- NULL pruning --------------------------------------------------------------------------


def test_drop_null_fields_keeps_null_structs_and_values(spark):
    schema = "id int, s struct<a: int, b: string, c: struct<x: double, y: array<int>>>, e string"
    rows = [
        (1, None, None),
        (2, (None, "", (float("nan"), None)), None),
        (3, (None, None, (None, [])), None),
    ]
    df = spark.createDataFrame(rows, schema)
    pruned = drop_null_fields(df)
    assert pruned.columns == ["id", "s"]
    assert [f.name for f in pruned.schema["s"].dataType.fields] == ["b", "c"]
    got = {r["id"]: r["s"] for r in pruned.collect()}
    assert got[1] is None
    assert got[2]["b"] == "" and math.isnan(got[2]["c"]["x"])
    assert got[3]["c"]["y"] == []
    assert drop_null_fields(pruned).schema == pruned.schema
    empty = df.where("id < 0")
    assert drop_null_fields(empty).schema == df.schema


def test_null_profile_counts_leaves_in_null_structs_as_null(spark):
    df = spark.createDataFrame([(None,), ((1, None),), ((None, [0]),)], "s struct<a: int, b: array<int>>")
    got = {r["path"]: (r["non_null"], r["n_rows"]) for r in null_profile(df).collect()}
    assert got == {"s.a": (1, 3), "s.b": (1, 3)}


# --- three-way merge -------------------------------------------------------------------------


def brute_merge(base, src, tgt):
    out = {}
    for k in set(base) | set(src) | set(tgt):
        b, s, t = base.get(k), src.get(k), tgt.get(k)
        if s == b:
            out[k] = ("kept", t)
        elif s == t:
            out[k] = ("same", t)
        elif t == b:
            out[k] = ("inserted" if b is None else "deleted" if s is None else "updated", s)
        else:
            out[k] = ("conflict", t)
    return out


# --- subset extraction ------------------------------------------------------------------------


# --- typed tables -----------------------------------------------------------------------------


def test_conform_rejects_unknown_and_fills_missing(spark):
    df = spark.createDataFrame([(1, "n")], "license_id long, name string")
    out = conform(df, read_schema("licenses"))
    assert out.schema == read_schema("licenses")
    assert out.collect()[0]["url"] is None
    with pytest.raises(ValueError, match="colour"):
        conform(spark.createDataFrame([(1, "red")], "license_id int, colour string"), read_schema("licenses"))


def read_schema(name):
    from curata.schemas import SCHEMAS

    return SCHEMAS[name]


def test_partition_values_round_trip(spark):
    root = run_dir(spark, "roundtrip")
    cats = [(1, "a", None, "007"), (2, "b", None, "Rivière basse"), (3, "c", None, " spaced "), (4, "d", None, None), (5, "e", None, "Car")]
    df = spark.createDataFrame(cats, "category_id int, name string, supercategory string, domain string")
    write_table(df, root, "categories")
    back = read_table(spark, root, "categories")
    assert back.columns == ["category_id", "name", "supercategory", "domain"]
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
    with pytest.raises(Exception, match="empty string"):
        write_table(spark.createDataFrame([(6, "f", None, "")], df.schema), run_dir(spark, "empty"), "categories")


# --- JSON Lines --------------------------------------------------------------------------------


# --- lookup updates and ids ---------------------------------------------------------------------


def test_update_from_overwrites_matches_only(spark):
    from curata.plans.rows import update_conflicts, update_from

    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (2, "e")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (2, None), (None, "n"), (9, "p"), (9, "q")], "k int, v string")
    got = sorted(update_from(target, source, "k", "k", "v", "v").collect(), key=lambda r: (r["k"] is None, r["k"] or 0, r["v"] or ""))
    assert [(r["k"], r["v"]) for r in got] == [(1, "x"), (2, None), (2, None), (3, "d"), (None, "c")]
    assert update_conflicts(target, source, "k", "k").count() == 0
    clash = spark.createDataFrame([(9, "z")], "k int, v string")
    assert [r["k"] for r in update_conflicts(clash, source, "k", "k").collect()] == [9]


def test_assign_ids_continue_after_start(spark):
    from curata.operators.ids import assign_ids, column_max

    df = spark.createDataFrame([(5, "b"), (7, "a"), (None, "c")], "asset_id bigint, name string")
    assert column_max(df, "asset_id") == 7
    assert column_max(df.where("asset_id < 0"), "asset_id") == -1
    out = assign_ids(df, column_max(df, "asset_id"), [F.col("name")]).collect()
    assert sorted((r["name"], r["asset_id"]) for r in out) == [("a", 8), ("b", 9), ("c", 10)]


# --- object store listing and packing ------------------------------------------------------------


def _tiny_store(root):
    # made-up objects for the test: an empty file, hidden and staging folders, nested keys
    objects = {
        "raw/a/img one.jpg": b"one",
        "raw/a/b/deep.png": b"deep" * 300,
        "raw/_staging/x.tmp": b"",
        "raw/.cache/y": b"cached",
        "raw2/other.bin": b"elsewhere",
    }
    for key, data in objects.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return objects


def test_list_files_includes_hidden_and_empty(spark):
    import tempfile

    from curata.sources.store import list_files

    root = tempfile.mkdtemp(prefix="tiny-store-")
    objects = _tiny_store(root)
    got = {r["file_path"]: r for r in list_files(spark, root, "s3a://raw/").collect()}
    want = {f"s3a://{k}": v for k, v in objects.items() if k.startswith("raw/")}
    assert set(got) == set(want)
    for uri, data in want.items():
        assert got[uri]["size_bytes"] == len(data) and got[uri]["file_name"] == uri.rsplit("/", 1)[1]
    assert {r["file_path"] for r in list_files(spark, root, "s3a://raw/a/b").collect()} == {"s3a://raw/a/b/deep.png"}
    assert list_files(spark, root, "s3a://nothing/").count() == 0


def test_pack_archives_skips_missing_and_writes_nothing_for_no_entries(spark):
    import tempfile
    import zipfile

    from curata.sources.media import pack_archives

    root = tempfile.mkdtemp(prefix="tiny-store-")
    objects = _tiny_store(root)
    manifest = spark.createDataFrame(
        [("one.jpg", 1, "s3a://raw/a/img one.jpg"), ("deep.png", 2, "s3a://raw/a/b/deep.png"),
         ("empty.tmp", 3, "s3a://raw/_staging/x.tmp"), ("gone.jpg", 4, "s3a://raw/missing.jpg")],
        "entry_name string, asset_id bigint, uri string",
    )
    out = tempfile.mkdtemp(prefix="tiny-zips-")
    report = {r["entry_name"]: r for r in pack_archives(manifest, root, out, shards=2).collect()}
    assert report["gone.jpg"]["status"] == "missing"
    members = {}
    for name in os.listdir(out):
        with zipfile.ZipFile(os.path.join(out, name)) as zf:
            for info in zf.infolist():
                members[info.filename] = zf.read(info)
    assert members == {"one.jpg": b"one", "deep.png": objects["raw/a/b/deep.png"], "empty.tmp": b""}
    empty_out = tempfile.mkdtemp(prefix="tiny-zips-")
    nothing = pack_archives(manifest.where("asset_id = 4"), root, empty_out, shards=2).collect()
    assert [r["status"] for r in nothing] == ["missing"] and os.listdir(empty_out) == []


# --- laws -------------------------------------------------------------------------------------------


def test_pages_add_up_to_the_sorted_table(spark):
    from curata.plans.rows import paginate

    rnd = random.Random(11)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"]), i) for i in range(57)]
    df = spark.createDataFrame(rows, "k int, s string, i int")
    order = [F.asc_nulls_first("k"), F.asc_nulls_first("i")]
    pages = [paginate(df, p, 10, order).collect() for p in range(1, 8)]
    flat = [r for page in pages for r in page]
    assert [r["row_number"] for r in flat] == list(range(1, 58))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    assert [(r["k"], r["s"], r["i"]) for r in flat] == want
    with pytest.raises(ValueError):
        paginate(df, 0, 10, order)


def test_dedup_by_key_is_idempotent(spark):
    from curata.operators.keys import dedup_by_key

    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "k int, v string")
    once = dedup_by_key(df, ["k"], [F.desc("v")])
    assert sorted((r["k"] is None, r["v"]) for r in once.collect()) == [(False, "b"), (False, "e"), (True, "d")]
    twice = dedup_by_key(once, ["k"], [F.desc("v")])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


@pytest.mark.parametrize("parts", [2, 5])
def test_ids_do_not_depend_on_partitioning(spark, parts, many_partitions):
    rnd = random.Random(5)
    keys = rnd.sample(range(10_000), 400)
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    one = {r["k"]: r["rid"] for r in number_rows(df.repartition(1), [F.col("k")], 0, "rid").collect()}
    many = {r["k"]: r["rid"] for r in number_rows(df.repartition(parts), [F.col("k")], 0, "rid").collect()}
    assert one == many == {k: i for i, k in enumerate(sorted(keys))}


def test_fetch_blobs_reports_digests_and_optional_bytes(spark):
    import hashlib
    import tempfile

    from curata.sources.media import fetch_blobs

    root = tempfile.mkdtemp(prefix="tiny-store-")
    objects = _tiny_store(root)
    uris = spark.createDataFrame([("s3a://raw/a/img one.jpg",), ("s3a://raw/_staging/x.tmp",), ("s3a://raw/none",)], "uri string")
    got = {r["uri"]: r for r in fetch_blobs(uris, root, with_content=True).collect()}
    assert got["s3a://raw/a/img one.jpg"]["content"] == b"one"
    assert got["s3a://raw/a/img one.jpg"]["sha256"] == hashlib.sha256(b"one").hexdigest()
    assert got["s3a://raw/_staging/x.tmp"]["status"] == "ok" and got["s3a://raw/_staging/x.tmp"]["size_bytes"] == 0
    assert got["s3a://raw/none"]["status"] == "failed" and got["s3a://raw/none"]["error"]
    assert "content" not in fetch_blobs(uris, root).columns
    assert objects


def test_list_files_refuses_to_stop_early(spark):
    import tempfile

    from curata.sources.store import list_files

    root = tempfile.mkdtemp(prefix="tiny-store-")
    _tiny_store(root)
    assert list_files(spark, root, "s3a://raw/", max_depth=3).count() == 4
    with pytest.raises(ValueError, match="deeper"):
        list_files(spark, root, "s3a://raw/", max_depth=2)
