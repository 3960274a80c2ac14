"""Bitmap deduplication that counts each serial ID exactly once, however late or often it arrives.

A watermark would evict old IDs, and deduplicating without one keeps a state row per ID. Instead,
each range of 32,768 IDs is stored as one bitmap, so a billion IDs take about 120 MB. Bitmaps and
totals are committed atomically, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.functions.expressions import or_false
from crewlens.runtime.scratch import materialize
from crewlens.runtime.session import run_concurrently
from crewlens.schemas import Table
from crewlens.sources.store import Store
from crewlens.streaming.batches import for_each_batch

_RANGE_BITS = 15


def make_seen_table(totals: Table) -> Table:
    """Define the bitmap table that tracks the serial IDs already counted in ``totals``."""
    return Table(
        f"{totals.name}_seen", {"id_range": "bigint", "bitmap": "binary"}, ("id_range",)
    )


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    )
    return or_false(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1)


def deduplicate_by_serial(
    df: DataFrame, serial_col: str, seen: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one row per serial ID not yet in ``seen``, and the updated bitmaps for those IDs."""
    position_cols = {
        "id_range": F.shiftright(serial_col, _RANGE_BITS),
        "bit": F.col(serial_col).bitwiseAND(2**_RANGE_BITS - 1),
    }
    joined = (
        df.dropDuplicates([serial_col])
        .withColumns(position_cols)
        .join(seen, "id_range", "left")
    )
    unseen = materialize(
        joined.filter(~_is_bit_set(F.col("bitmap"), F.col("bit"))).drop("bitmap")
    )
    new_bitmaps = unseen.groupBy("id_range").agg(
        F.bitmap_construct_agg("bit").alias("bitmap")
    )
    combined = seen.join(new_bitmaps, "id_range", "left_semi").union(new_bitmaps)
    bitmaps = combined.groupBy("id_range").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )
    return unseen.select(*df.columns), bitmaps


def distinct_total_updates(
    stream: DataFrame,
    serial_col: str,
    store: Store,
    table: Table,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataStreamWriter:
    """Maintain a table of running aggregates over a stream deduplicated by ``serial_col``.

    Each input row has the table's columns and is treated as a partial aggregate. ``aggregations``
    maps each non-key column to the aggregate function that merges its values.
    """

    def aggregate_batch(batch: DataFrame) -> None:
        unseen, bitmaps = deduplicate_by_serial(
            batch, serial_col, store.read(make_seen_table(table))
        )
        existing = store.read(table).join(
            unseen.select(*table.key).distinct(), [*table.key], "semi"
        )
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        )
        updated = (
            existing.unionByName(table.conform(unseen))
            .groupBy(*table.key)
            .agg(*agg_exprs)
        )
        changes = [(table, updated), (make_seen_table(table), bitmaps)]
        with store.transaction() as transaction:
            run_concurrently(
                store.spark, lambda change: transaction.upsert(*change), changes
            )

    return for_each_batch(stream, aggregate_batch)
