"""Partition the pairwise comparisons within a group into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewlens.llm.lineage import written_down
from crewlens.runtime.skew import skew_aware_join

Comparison = Callable[[pa.Table, pa.Table], pa.Table]


def compare_in_tiles(
    members: DataFrame,
    weight: Column,
    block_weight: int,
    compare: Comparison,
    schema: str,
) -> DataFrame:
    """Call ``compare(left, right)`` on blocks of ``members``, covering each candidate pair once.

    Each row has a ``node``, a ``group`` and an ``active`` flag. Candidate pairs share a group and
    include at least one active row. Rows are hash-partitioned into blocks whose ``weight`` sums to
    about ``block_weight``, so a group of any size is spread over tasks that each hold two blocks.
    ``left`` is always active. If ``left is right``, the block is compared with itself.
    """
    active = F.col("active")

    def count_blocks(condition: Column) -> Column:
        n_by_weight = F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / block_weight
        )
        return F.least(n_by_weight, F.count_if(condition))

    block_counts = members.groupBy("group").agg(
        count_blocks(active).alias("n_active"), count_blocks(~active).alias("n_passive")
    )
    n_active = F.col("n_active")
    n_passive = F.col("n_passive")
    node_hash = F.xxhash64("node")
    block = F.when(active, F.pmod(node_hash, n_active)).otherwise(
        n_active + F.pmod(node_hash, n_passive)
    )
    partners = F.sequence(
        F.lit(0), F.when(active, n_active + n_passive).otherwise(n_active) - 1
    )
    tiled = (
        skew_aware_join(
            members,
            written_down(block_counts.where(n_active > 0)),
            "group",
            "inner",
            "node",
        )
        .select(
            *members.columns, block.alias("block"), F.explode(partners).alias("partner")
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        is_left = pc.equal(tile["block"], tile["low"])
        left = tile.filter(is_left)
        right = tile.filter(pc.invert(is_left))
        return compare(left, right) if len(left) and len(right) else empty_result

    return tiled.groupBy("group", "low", "high").applyInArrow(compare_tile, schema)
