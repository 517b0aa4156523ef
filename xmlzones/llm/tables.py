"""Helpers that the operators share: written intermediate tables, ranks and running
totals over a whole table, and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xmlzones.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which computes it
    once and cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


# Rows that one task ranks or sums at most, on average.
ROWS_PER_RANGE = 100_000


def with_ranges(df: DataFrame, order: str, name: str, rows: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds column ``name``: the number of the row's range, counted from 0, where the
    ranges cut the order of a numeric column (nulls first) into about equal parts.
    Only the cut points reach the driver: one number for every ``rows`` rows."""
    n = df.count()
    parts = max(1, -(-n // rows))
    cuts: list = []
    if parts > 1:
        shares = [i / parts for i in range(1, parts)]
        cuts = df.agg(F.percentile_approx(order, shares, max(10_000, 20 * parts))).first()[0] or []
    cuts = sorted(set(cuts))
    if not cuts:
        return df.withColumn(name, F.lit(0))
    return df.withColumn(name, F.coalesce(_bucket(F.col(order), cuts), F.lit(0)))


def _bucket(value: Column, cuts: list) -> Column:
    """How many of the ascending cuts are at most ``value``, by halving."""
    bounds = F.array(*[F.lit(c) for c in cuts])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, k: F.when(F.get(bounds, n + k - 1) <= value, n + k).otherwise(n))


def ranked(df: DataFrame, groups: list[str], order: list[str], name: str, chunk: str) -> DataFrame:
    """Adds column ``name``: the row's place in its group, gapless from 0, in the order of
    (``chunk``, ``order``).

    Rows are numbered within (group, chunk), so a hot group is spread over its chunks;
    the places before each chunk come from the chunk sizes."""
    sizes = df.groupBy(*groups, chunk).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, chunk, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*groups, chunk).orderBy(*order)) - 1
    return (
        df.withColumn("_place", within)
        .join(starts, [*groups, chunk])
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_start", "_place")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): one row (node, component) per
    linked node, where ``component`` is the smallest node that it can reach.

    Alternates two steps until nothing changes: every node points its larger neighbours,
    then its smaller ones, at the smallest node it knows.  Each step is a grouped
    minimum and a join, so a node with very many links needs no task of its own."""
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = saved(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a != b").distinct(), "links"
        )
        now = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
