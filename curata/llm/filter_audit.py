"""How a set of document filters interacts, whatever order they run in.

Each document fails some of the filters.  Per part of the corpus, the counts of
all failure masks form a decision diagram: one level per filter, one branch for
documents that pass it and one for those that fail.  Along the path on which
everything passes, the failing branches hold what each filter removes.  A swap
of two adjacent levels gives the diagram of another order, and a chain of such
swaps leads through all orders.  Documents are only counted, so a part with a
third of them costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.session import materialize, ship_package

#: Sums of a diagram's documents: all, good ones, toxic ones.
Sums = tuple[int, int, int]
#: (sums, diagram of those that pass, diagram of those that fail); the last two are None below the last level.
Diagram = tuple[Sums, "Diagram | None", "Diagram | None"]


def text_filters(text: str = "text") -> dict[str, Column]:
    """Failure conditions on a text's words, case and symbols; NULL counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(whole),
        "D": whole.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str = "source", text: str = "text") -> DataFrame:
    """Documents by ``part``, ``fails`` (bit k: the k-th filter), ``good`` and ``toxic``, with their number ``n``.

    One filter is added behind the given ones: a text that a document with a
    smaller id has too.  Per text only the first document passes it, so two
    counts tell all: one of every document and one of the first of each text.
    """
    fails = sum(F.when(condition, F.lit(1 << k)).otherwise(0) for k, condition in enumerate(filters.values()))
    tags = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    tagged = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        fails.alias("fails"),
    ).join(tags, "doc_id", "left")
    kinds = ["part", "fails", *(F.coalesce(tag, F.lit(False)).alias(tag) for tag in ("good", "toxic"))]
    tagged = materialize(tagged.select("doc_id", "digest", *kinds), "failures")
    kinds = ["part", "fails", "good", "toxic"]
    first = tagged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *kinds)).alias("first"))
    first = first.select("first.*").groupBy(*kinds).agg(F.count("*").alias("n"))
    repeated = tagged.groupBy(*kinds).agg(F.count("*").alias("n")).union(first.withColumn("n", -F.col("n")))
    repeated = repeated.withColumn("fails", F.col("fails") + (1 << len(filters)))
    return repeated.union(first).groupBy(*kinds).agg(F.sum("n").alias("n"))


def _join(passing: Diagram, failing: Diagram) -> Diagram:
    return tuple(map(sum, zip(passing[0], failing[0]))), passing, failing


def build_diagram(counts: dict[int, Sums], levels: int, mask: int = 0, level: int = 0) -> Diagram:
    """The diagram of ``counts`` by failure mask, with the filters' bits as levels in their order."""
    if level == levels:
        return counts.get(mask, (0, 0, 0)), None, None
    return _join(*(build_diagram(counts, levels, mask | (bit << level), level + 1) for bit in (0, 1)))


def swap_levels(diagram: Diagram, level: int) -> Diagram:
    """The same documents with the filters of ``level`` and the next one in each other's place."""
    _, passing, failing = diagram
    if level:
        return diagram[0], swap_levels(passing, level - 1), swap_levels(failing, level - 1)
    return diagram[0], _join(passing[1], failing[1]), _join(passing[2], failing[2])


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places of adjacent swaps that lead through all orders of ``n`` items, each seen once.

    The last item moves through the others and back; whenever it reaches an
    end, the others take their own next swap.
    """
    if n < 2:
        return
    others, ahead = adjacent_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if ahead else range(n - 1)
        swap = next(others, None)
        if swap is None:
            return
        yield swap + ahead
        ahead = not ahead


def audit_orders(counts: dict[int, Sums], names: str) -> list[tuple]:
    """What every step of every order removes: (order, step, kept, removed, redundant, unique, good lost, toxic lost, removed over all orders)."""
    diagram, order = build_diagram(counts, len(names)), list(names)
    steps = []
    for swap in (None, *adjacent_swaps(len(names))):
        if swap is not None:
            diagram = swap_levels(diagram, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        node = diagram
        for step, name in enumerate(order, 1):
            _, passing, failing = node
            steps.append(("".join(order), step, name, passing[0][0], *failing[0]))
            node = passing
    # The first filter removes all that fail it, the last one those that fail nothing else.
    failing = {name: removed for _, step, name, _, removed, *_ in steps if step == 1}
    unique = {name: removed for _, step, name, _, removed, *_ in steps if step == len(names)}
    over_all = dict.fromkeys(names, 0)
    for _, _, name, _, removed, *_ in steps:
        over_all[name] += removed
    return [
        (order, step, kept, removed, failing[name] - removed, unique[name], good, toxic, over_all[name])
        for order, step, name, kept, removed, good, toxic in steps
    ]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text") -> DataFrame:
    """Effect of every filter at every place of every order, per value of ``part``.

    The filters are those of :func:`text_filters` and ``E``, which fails a text
    that a smaller ``doc_id`` has too.  ``labels`` (``doc_id``, ``quality``, ``toxic``) marks
    good and toxic documents; without a label a document is neither, and of
    repeated labels one that marks it is enough.

    Returns ``part`` (NULL becomes the empty string), ``filter_order``, ``step`` and the counts
    ``kept``, ``removed``, ``redundant`` (fail this filter but went earlier), ``unique_fails`` (fail
    no other filter), ``good_lost``, ``toxic_lost`` and ``shapley`` (removed by this filter,
    summed over all orders).  A NULL text is an empty one.  A NULL id is larger
    than all others; rows equal in id and text repeat the first of them.  Other
    columns are not used.  No documents give no rows.
    """
    ship_package(docs.sparkSession)
    filters = text_filters(text)
    names = "".join(filters) + "E"
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        counts = {mask: (n, good, toxic) for mask, n, good, toxic in group[["fails", "n", "n_good", "n_toxic"]].itertuples(index=False)}
        return pd.DataFrame([(group["part"].iloc[0], *row) for row in audit_orders(counts, names)], columns=columns)

    sums = count_failures(docs, labels, filters, part, text).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(tag), F.col("n")).otherwise(0)).alias(f"n_{tag}") for tag in ("good", "toxic"))
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:])
    return sums.groupBy("part").applyInPandas(audit, schema)
