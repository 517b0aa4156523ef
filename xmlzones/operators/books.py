"""Views of the raw zone's book records: the current record of each book, its history, and
the catalog books that the feed failed to deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xmlzones.functions.columns import MICROS_PER_HOUR, epoch_micros
from xmlzones.operators.records import PROCESSING_TIME, trim_strings

NAMES = ["title", "author_fname", "author_lname"]


def current_records(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The newest record of each book (``id``), taken whole: the columns given and
    ``processing_time``.

    Texts lose surrounding spaces first; rows without an id are left out.  Where several
    rows share the latest time, the greatest in the order of ``columns`` is taken.  Each task keeps one row
    a book before the shuffle."""
    rows = trim_strings(raw.select("id", *[c for c in columns if c != "id"], PROCESSING_TIME)).where("id != ''")
    newest = F.max(F.struct(PROCESSING_TIME, *columns)).alias("newest")
    return rows.groupBy("id").agg(newest).select(*[f"newest.{c}" for c in columns], f"newest.{PROCESSING_TIME}")


def _with_neighbour(rows: DataFrame, value: str, name: str, *, later: bool) -> DataFrame:
    """Adds ``name``: ``value`` (never null) of the book's next row before or after by time.

    Rows are put in order within a book's hour, and the hours of a book by one row each, so a
    book with very many rows is no single task's work."""
    within, across = F.col(PROCESSING_TIME), F.col("_hour")
    within, across = (within.desc(), across.desc()) if later else (within.asc(), across.asc())
    last = (F.min_by if later else F.max_by)(value, PROCESSING_TIME)
    edges = rows.groupBy("id", "_hour").agg(last.alias("_edge")).select(
        "id", "_hour", F.lag("_edge").over(Window.partitionBy("id").orderBy(across)).alias("_beyond")
    )
    inside = F.lag(value).over(Window.partitionBy("id", "_hour").orderBy(within))
    return (
        rows.withColumn("_inside", inside)
        .join(edges, ["id", "_hour"])
        .withColumn(name, F.coalesce("_inside", "_beyond"))
        .drop("_inside", "_beyond")
    )


def record_history(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Every version of each book's record (``id`` and ``columns``) with the time span in which
    it was current: ``valid_from``, and ``valid_to``, which is null for the last one.

    Texts lose surrounding spaces first; rows without an id are left out.  Of differing records
    at one time, the greatest in the order of ``columns`` counts.  Equal records that follow each
    other are one version; a record that returns after another is a new one."""
    rows = trim_strings(raw.select("id", *columns, PROCESSING_TIME)).where("id != ''")
    states = rows.groupBy("id", PROCESSING_TIME).agg(F.max(F.struct(*columns)).alias("record"))
    states = states.withColumn("_hour", F.floor(epoch_micros(PROCESSING_TIME) / MICROS_PER_HOUR))
    before = _with_neighbour(states, "record", "_before", later=False)
    versions = before.where(~F.col("record").eqNullSafe(F.col("_before"))).drop("_before")
    spans = _with_neighbour(versions, PROCESSING_TIME, "valid_to", later=True)
    return spans.select("id", *[f"record.{c}" for c in columns], F.col(PROCESSING_TIME).alias("valid_from"), "valid_to")


def _plain(text: Column) -> Column:
    """Text as XML can tell it apart: without surrounding spaces, null as empty."""
    return F.coalesce(F.btrim(text, F.lit(" ")), F.lit(""))


def undelivered_books(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Catalog books of which no raw record agrees in title and author.

    Returns book_id, status (``missing`` if the book has no record at all, else
    ``differs``) and records, its number of raw records.  A record belongs to a book if its id, without
    surrounding spaces, is book_id in digits.  Null and empty texts are equal.  Equal records
    are counted before they are joined, so a book with very many of them sends few rows."""
    records = raw.select(F.btrim("id", F.lit(" ")).alias("id"), *[_plain(F.col(c)).alias(c) for c in NAMES])
    records = records.groupBy("id", *NAMES).agg(F.count(F.lit(1)).alias("n"))
    books = catalog.select(
        "book_id",
        F.col("book_id").cast("string").alias("id"),
        *[_plain(F.col(c)).alias(f"own_{n}") for n, c in zip(NAMES, ["title", "author.fname", "author.lname"])],
    )
    agrees = F.lit(True)
    for c in NAMES:
        agrees = agrees & (F.col(c) == F.col(f"own_{c}"))
    found = books.join(records, "id", "left").groupBy("book_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.coalesce(F.bool_or(agrees), F.lit(False)).alias("agrees")
    )
    status = F.when(F.col("records") == 0, "missing").otherwise("differs")
    return found.where("not agrees").select("book_id", status.alias("status"), "records")
