"""De-duplication of records.

Which columns form the key decides what a repeat is; nulls compare equal in every
form here.  Batch forms aggregate with a map-side partial step, so a hot key is
combined inside each task before the shuffle and never gathered in one place.

Streaming forms:

* within a watermark (the default): repeats are dropped only while the first
  record is younger than the watermark delay, so state stays bounded; records
  behind the watermark are dropped as late;
* for all time: no watermark, state grows with the number of distinct keys.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xmlzones.operators.records import PROCESSING_TIME, with_hour_partitions

WATERMARK_DELAY = "1 hour"


def first_arrivals(df: DataFrame, keys: list[str], time_column: str = PROCESSING_TIME) -> DataFrame:
    """One row per distinct key, with the least ``time_column`` among its rows and
    that time's UTC ``year, month, day, hour``."""
    return with_hour_partitions(
        df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(time_column).alias(time_column)),
        time_column,
    )


def combine_repeats(records: DataFrame, keys: list[str], time_column: str = PROCESSING_TIME) -> DataFrame:
    """Drop most repeats inside each task, before a stream's state sees them.

    Streaming de-duplication sends every row to the task that holds its key's state, so a
    record that makes up a third of a micro-batch would all go to one task.  Here each Arrow
    batch of rows keeps one row a key.  It is the latest, so a repeat behind the watermark
    never stands in for one that is not.  (Such a repeat then counts as a repeat, not as late,
    in the stream's metrics.)"""

    keyed, time = [records.columns.index(k) for k in keys], records.columns.index(time_column)

    def combine(batches):
        for batch in batches:
            latest_first = pc.array_sort_indices(batch.column(time), order="descending")
            names = [f"key_{i}" for i in keyed]
            table = pa.table([*[batch.column(i).take(latest_first) for i in keyed], latest_first], names=[*names, "row"])
            kept = table.group_by(names, use_threads=False).aggregate([("row", "first")]).column("row_first")
            yield batch.take(kept.combine_chunks().sort())

    # Plain names, since a column of a Python stage can't have a dot in its name.
    plain = records.toDF(*[f"c{i}" for i in range(len(records.columns))])
    return plain.mapInArrow(combine, plain.schema).toDF(*records.columns)


def drop_repeats_within_watermark(
    stream: DataFrame, keys: list[str], time_column: str = PROCESSING_TIME, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Streaming de-duplication with bounded state: a key is remembered until the
    watermark passes its first time plus ``delay``."""
    return stream.withWatermark(time_column, delay).dropDuplicatesWithinWatermark(keys)


def drop_repeats_forever(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Streaming de-duplication for all time; state grows with distinct keys."""
    return stream.dropDuplicates(keys)


def map_key(fields: Column) -> Column:
    """A comparable, canonical form of a map (entries sorted by key), usable as a
    grouping or de-duplication key."""
    return F.array_sort(F.map_entries(fields))


def map_digest(fields: Column) -> Column:
    """A key of fixed size for a map: equal maps have equal digests, whatever the
    order of their entries, and different maps different ones."""
    return F.sha2(F.to_json(map_key(fields)), 256)


def record_digest(columns: list[str]) -> Column:
    """A key of fixed size for a record that stays the same when columns are added to its
    schema, as long as they are null: names and texts of the columns that aren't."""
    texts = [F.col(f"`{c}`").cast("string").alias(c) for c in sorted(columns)]
    return F.sha2(F.to_json(F.struct(*texts), {"ignoreNullFields": "true"}), 256)


def same_record(left: str, right: str, keys: list[str]) -> Column:
    """Whether rows of two aliased tables are equal in all ``keys``, nulls included."""
    equal = [F.col(f"{left}.`{k}`").eqNullSafe(F.col(f"{right}.`{k}`")) for k in keys]
    return reduce(lambda a, b: a & b, equal)


def not_held(records: DataFrame, held: DataFrame, keys: list[str], time_column: str = PROCESSING_TIME) -> DataFrame:
    """First arrivals of the records whose ``keys`` no row of ``held`` has.

    ``held`` may be far larger than ``records``: it is first reduced to the keys that
    occur in both, which needs no shuffle of ``held`` while the records are few enough to be
    broadcast, and Spark decides that by their size."""
    columns = [F.col(f"`{k}`") for k in keys]
    new = records.groupBy(*columns).agg(F.min(time_column).alias(time_column))
    met = held.select(*columns).alias("h").join(new.alias("n"), same_record("h", "n", keys), "left_semi").distinct()
    return new.alias("n").join(met.alias("m"), same_record("n", "m", keys), "left_anti")


def redeliveries(
    messages: DataFrame,
    keys: list[str],
    id_columns: tuple[str, str, str] = ("topic", "partition", "offset"),
    time_column: str = "timestamp",
) -> DataFrame:
    """Every message that repeats the record of an earlier message.

    Messages are distinct by ``id_columns`` (stored copies count once).  A key's
    first message has the least ``(timestamp, partition, offset)``; every other
    message is returned with the first one's partition and offset.  The first
    message per key comes from a partial aggregate, and the join back on the key
    can be split by adaptive execution when one key is hot."""
    topic, partition, offset = id_columns
    distinct = messages.dropDuplicates(list(id_columns))
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    firsts = distinct.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(
        F.min(F.struct(F.col(time_column), F.col(partition), F.col(offset))).alias("__first")
    )
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    first = F.col("__first")
    is_first = (
        (F.col(time_column) == first[time_column])
        & (F.col(partition) == first[partition])
        & (F.col(offset) == first[offset])
    )
    return (
        distinct.join(firsts, cond, "inner")
        .where(~is_first)
        .select(
            topic,
            partition,
            offset,
            time_column,
            *keys,
            first[partition].alias(f"first_{partition}"),
            first[offset].alias(f"first_{offset}"),
        )
    )


def distinct_per_hour_estimate(
    df: DataFrame, keys: list[str], time_column: str = "timestamp", rsd: float = 0.02
) -> DataFrame:
    """Estimated distinct keys per UTC hour (HyperLogLog++), the size of the state
    a streaming de-duplication keeps.  Each task builds small sketches that are
    merged after the shuffle, so a hot hour costs no more than any other.  The
    default relative standard deviation of 2% keeps about 95% of hours within 4%
    and every hour far inside 15%; small hours are counted almost exactly."""
    hourly = with_hour_partitions(df.select(time_column, F.struct(*keys, *[F.col(k).isNull().alias(f"__no_{k}") for k in keys]).alias("__key")), time_column)
    return hourly.groupBy("year", "month", "day", "hour").agg(
        F.approx_count_distinct("__key", rsd).cast("long").alias("distinct_records")
    )



def behind_watermark(
    records: DataFrame,
    time_column: str = PROCESSING_TIME,
    partition_columns: tuple[str, ...] = ("topic", "partition"),
    order_column: str = "offset",
    delay_seconds: int = 3600,
    block_size: int = 100_000,
) -> DataFrame:
    """Records a watermark of ``delay_seconds`` drops as late, with a ``watermark``
    column: the latest time seen before the record in its partition's arrival
    order (``order_column``), minus the delay.

    The running maximum is a two-level scan, so no partition is sorted in one
    task: offsets are cut into blocks of ``block_size``; a block's own maximum
    feeds a prefix over blocks (one row per block), and each record combines that
    prefix with the running maximum inside its own block."""
    block = "__block"
    blocked = records.withColumn(block, F.floor(F.col(order_column) / F.lit(block_size)))
    before_blocks = Window.partitionBy(*partition_columns).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    per_block = (
        blocked.groupBy(*partition_columns, block)
        .agg(F.max(time_column).alias("__block_max"))
        .select(*partition_columns, block, F.max("__block_max").over(before_blocks).alias("__before_block"))
    )
    inside = Window.partitionBy(*partition_columns, block).orderBy(order_column).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("__before_in_block", F.max(time_column).over(inside)).join(
        per_block, [*partition_columns, block], "left"
    )
    seen = F.greatest(F.col("__before_block"), F.col("__before_in_block"))
    watermark = seen - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return (
        scanned.withColumn("watermark", watermark)
        .where(F.col(time_column) < F.col("watermark"))
        .drop(block, "__before_block", "__before_in_block")
    )


def behind_batch_watermark(
    records: DataFrame,
    batch_column: str,
    time_column: str = PROCESSING_TIME,
    delay_seconds: int = 3600,
    lag_batches: int = 2,
) -> DataFrame:
    """Records a streaming watermark drops when ``batch_column`` numbers the
    micro-batches.  Adds ``watermark``: the latest time of the batches at least
    ``lag_batches`` before, minus the delay.  Structured Streaming filters late
    rows against the watermark the previous batch started with, so a batch's own
    times and those of the batch just before it do not count yet (a lag of 2).

    The latest time per batch is a partial aggregate (one row per batch); the
    running maximum over batches runs on that small table, which is joined back
    to the records."""
    per_batch = records.groupBy(batch_column).agg(F.max(time_column).alias("__batch_max"))
    earlier = Window.orderBy(batch_column).rangeBetween(Window.unboundedPreceding, -lag_batches)
    marks = per_batch.select(
        batch_column,
        (
            F.max("__batch_max").over(earlier)
            - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
        ).alias("watermark"),
    )
    return records.join(marks, batch_column).where(F.col(time_column) < F.col("watermark"))
