"""Fixed-memory approximate aggregations, for when exact ones would shuffle every value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_empty_string
from crewlens.functions.tasks import is_backlog, task_date, task_month
from crewlens.functions.text import extract_terms
from crewlens.operators.terms import get_top_terms, fit_vocabulary
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import repartition_small_scan

_PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_REGISTER_BITS = 14

# This many counters keep a term's count error below 0.003% of all occurrences.
_MAX_TRACKED_TERMS = 90_000


def effort_quantiles(tasks: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the seconds logged on started tasks, per project and overall."""
    probabilities = [percent / 100 for percent in _PERCENTILES]
    grouped = (
        tasks.filter(F.col("spent_seconds").isNotNull() & ~is_backlog())
        .rollup("project_code")
        .agg(
            F.when(F.grouping("project_code") == 1, "all")
            .otherwise("project")
            .alias("scope"),
            F.count("*").alias("n_tasks"),
            F.percentile_approx(
                "spent_seconds", probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    is_reported = (F.col("scope") == "all") | F.col("project_code").isNotNull()
    return grouped.filter(is_reported & (F.col("n_tasks") > 0)).select(
        "scope",
        or_empty_string("project_code").alias("project_code"),
        "n_tasks",
        *(
            F.col("quantiles")[i].alias(f"p{p}_seconds")
            for i, p in enumerate(_PERCENTILES)
        ),
    )


def monthly_headcount(tasks: DataFrame) -> DataFrame:
    """Estimate distinct assignees and projects per skill, monthly and overall (month ``all``)."""
    sketch_cols = {"n_people": "assignee_code", "n_projects": "project_code"}
    skill = F.explode(F.array_distinct(F.array_compact("skills.skill")))
    monthly = (
        tasks.filter(task_date().isNotNull())
        .select(
            task_month().alias("month"), *sketch_cols.values(), skill.alias("skill")
        )
        .groupBy("skill", "month")
        .agg(
            F.count("*").alias("n_tasks"),
            # The sketch ignores empty strings as well as nulls; add a suffix to count empty strings.
            *(
                F.hll_sketch_agg(
                    F.concat(source_col, F.lit("#")), _REGISTER_BITS
                ).alias(name)
                for name, source_col in sketch_cols.items()
            ),
        )
    )
    return (
        monthly.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("skill", "month")
        .agg(
            F.sum("n_tasks").alias("n_tasks"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def frequent_terms(
    texts: DataFrame, k: int, tracked: int = _MAX_TRACKED_TERMS
) -> DataFrame:
    """Find the top ``k`` terms with a frequent-items sketch, which avoids shuffling rare terms.

    The sketch only returns terms whose counts exceed its error bound. If it returns fewer than
    ``k``, fall back to exact counts.
    """
    texts = repartition_small_scan(texts.select("text"))
    # Merge sketches in two stages so that no task receives a sketch from every partition.
    n_merge_groups = math.isqrt(texts.sparkSession.sparkContext.defaultParallelism)
    term_counts = materialize(
        texts.withColumn("merger", F.spark_partition_id() % n_merge_groups)
        .select("merger", F.explode(extract_terms(F.col("text"))).alias("term"))
        .groupBy("merger")
        .agg(F.expr(f"approx_top_k_accumulate(term, {tracked})").alias("sketch"))
        # Without a grouping key an empty partition gives an untyped sketch, which fails to merge.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})")))
        .toDF("term", "occurrences")
    )
    if term_counts.count() < k:
        term_counts = fit_vocabulary(texts).select("term", "occurrences")
    return get_top_terms(term_counts, k)
