"""Joins, deduplication and running totals that keep partitions balanced under heavy key skew."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.runtime.scratch import materialize, materialize_with_metrics
from crewlens.runtime.session import scoped_settings

# A key is hot if its row count exceeds both _ROWS_PER_SALT and 1 / _MAX_HOT_KEYS of the total
# row count of all keys above _ROWS_PER_SALT.
_ROWS_PER_SALT = 100_000
_MAX_HOT_KEYS = 50_000

# A Parquet input below this size may have fewer row groups than the cluster has cores.
_SMALL_SCAN_BYTES = 256 << 20

# Files of this size fit in driver memory even if they expand 100x when decoded.
_TINY_BROADCAST_BYTES = 256 << 10

# Maximum Bloom filter size in 64-bit words. At 8 million keys, the false positive rate is 1 in 30.
_BLOOM_FILTER_WORDS = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def only_tiny_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the broadcast threshold within the context so that joins shuffle all but tiny tables.

    Spark estimates table size from file size and ignores the rows that ``explode`` adds. Parquet
    encodes a repeated code in a few bits, so millions of code pairs could otherwise fall under the
    threshold and be collected to the driver.
    """
    threshold = min(_get_broadcast_threshold(spark), _TINY_BROADCAST_BYTES)
    return scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    )


def _find_hot_keys(fact_df: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the hot keys and their ``_n_salts``, or None if no key exceeds ``_ROWS_PER_SALT``.

    The threshold scales with the row count, so at most ``_MAX_HOT_KEYS`` keys are returned.
    """
    counts = (
        fact_df.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("_n_rows"))
    )
    n_rows = F.col("_n_rows")
    frequent_keys, (total_rows,) = materialize_with_metrics(
        counts.filter(n_rows > _ROWS_PER_SALT), F.sum(n_rows)
    )
    if not total_rows:
        return None
    rows_per_salt = max(_ROWS_PER_SALT, total_rows / _MAX_HOT_KEYS)
    n_salts = F.ceil(n_rows / rows_per_salt).cast("int").alias("_n_salts")
    return frequent_keys.filter(n_rows > rows_per_salt).select(*join_keys, n_salts)


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | Column = "task_key",
) -> DataFrame:
    """Join ``fact_df``, which may have hot keys, to ``dim_df``, which has few rows per key.

    ``dim_df`` is broadcast if it passes ``fits_broadcast``. Otherwise, fact rows are counted per
    join key, and each hot key is salted with a hash of ``spread_by``. The number of salts is
    proportional to the key's row count, and only the dimension rows of hot keys are replicated.
    A ``fact_df`` small enough to broadcast cannot overload a task, so it is joined without salting.

    ``how`` is one of inner, left, left_semi and left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), join_keys, how)
    hot_keys = None if fits_broadcast(fact_df) else _find_hot_keys(fact_df, join_keys)
    if hot_keys is None:
        return fact_df.join(dim_df, join_keys, how)
    fact_df, dim_df = (
        df.join(F.broadcast(hot_keys), join_keys, "left") for df in (fact_df, dim_df)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt", "_n_salts"
    )


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to a blocked Bloom filter in which each key sets three bits of one word."""
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows matching ``keys_df`` without shuffling ``df``. May include false positives."""
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df.distinct()), keys_df.columns, "left_semi")
    return _apply_bloom_filter(df, keys_df, "left_semi")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns. The column types must match.

    A plain join would shuffle every row when the keys are too large to broadcast. Instead, a
    bounded-size Bloom filter drops most unmatched rows before the shuffle, and an exact join then
    removes the false positives.
    """
    return prefilter_by_keys(df, keys_df).join(
        keys_df.distinct(), keys_df.columns, "left_semi"
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes. Only Bloom filter matches are shuffled."""
    if fits_broadcast(keys_df):
        return df.join(keys_df, keys_df.columns, "left_anti")
    false_positives = _apply_bloom_filter(df, keys_df, "left_semi").join(
        keys_df, keys_df.columns, "left_anti"
    )
    return false_positives.unionByName(_apply_bloom_filter(df, keys_df, "left_anti"))


def repartition_small_scan(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Large scans and streams are returned unchanged. Partitioning by a unique ``key`` avoids a
    shuffle when later grouping by that key.
    """
    if df.isStreaming or estimate_size_bytes(df) > _SMALL_SCAN_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key)


def training_partitions(n_rows: int) -> int:
    """Return the partition count for a table used in iterative model training.

    A task should have at least 10,000 rows to justify its overhead, and at most a million. Each
    task reports to the driver in every iteration, so the count is capped at 12 until those
    partitions are full. Seeded sampling depends on the partitioning, so the count is based only on
    the number of rows and not on the cluster size.
    """
    return max(1, min(12, math.ceil(n_rows / 10_000)), math.ceil(n_rows / 1_000_000))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by`` values.

    Partial aggregation drops superseded rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    return df.groupBy(*key).agg(latest_row).select(*key, "winner.*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit before and after the shuffle, so no task receives a whole large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_range_slices(
    df: DataFrame, order_by: Sequence[str | Column], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add the partition ID as ``slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partition_args = [n_partitions] if n_partitions else []
    partitioned_df = df.repartitionByRange(*partition_args, *order_by)
    return materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    values: dict[str, Column],
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add a running total of each named value within each group, including the current row.

    A plain window would sort a whole group in one task. Instead, each range partition is summed
    independently and then offset by the group's total over the preceding partitions. ``order_by``
    must be unique within each group.
    """
    partitioned_df = with_range_slices(df, [*group_by, *order_by])
    window_key = F.struct(*group_by, "slice")
    offset_window = Window.partitionBy(*group_by or [F.lit(0)]).orderBy("slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *(F.sum(name).over(offset_window).alias(name) for name in values)
    )
    # Only a group continuing from an earlier partition needs an offset, so this has at most one
    # row per partition.
    offsets_df = (
        partitioned_df.groupBy(*group_by, "slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns(
            {"_carried": offsets, "_n_earlier": F.count("*").over(offset_window)}
        )
        .filter(F.col("_n_earlier") > 0)
        .select(window_key.alias("_piece"), "_carried")
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(value).over(running_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, value in values.items()
    }
    return (
        partitioned_df.withColumn("_piece", window_key)
        .join(F.broadcast(offsets_df), "_piece", "left")
        .withColumns(totals)
        .select(*df.columns, *values)
    )


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add a single running total column. See ``with_running_totals``."""
    return with_running_totals(df, {name: value}, group_by, order_by)


def with_row_index(
    df: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 0-based row index per group, ordered by ``order_by``. Scales to any group size."""
    return with_running_total(df, name, F.lit(1), group_by, order_by).withColumn(
        name, F.col(name) - 1
    )
