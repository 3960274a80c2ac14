"""Suggest employees from the most similar projects without an all-pairs comparison.

A project's profile is its L2-normalized vector of task counts per skill. Projects with a team are
sorted to cluster similar profiles, then grouped into a tree of bounding boxes (a packed R-tree;
Kamel and Faloutsos, 1993). Each project first draws external candidates from its neighbours in sort
order. The k-th candidate's similarity plus the tolerance sets a pruning threshold (``bar``), and
the search descends only into boxes that could exceed it. The similarity at each rank is therefore
within the tolerance of the optimum, and the denser the profiles, the more projects are resolved
from their neighbours alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_zero
from crewlens.functions.skills import skill_set
from crewlens.operators.portfolio import aggregate_assignee_workloads
from crewlens.runtime.scratch import materialize, materialize_with_metrics
from crewlens.runtime.skew import (
    top_k_per_group,
    latest_per_key,
    skew_aware_join,
    with_row_index,
    only_tiny_broadcasts,
    with_running_total,
)

TOLERANCE = 0.004

_FAN_OUT = 8
_NEIGHBOURS = 16
_GRID_STEPS = (2, 4, 8, 16, 32, 64)


def build_project_profiles(tasks: DataFrame) -> DataFrame:
    """Count tasks per project and skill, L2-normalized within each project as ``weight``."""
    counts = materialize(
        tasks.filter(F.col("project_code").isNotNull())
        .select(
            "project_code", F.explode(skill_set(F.col("skills.skill"))).alias("skill")
        )
        .groupBy("project_code", "skill")
        .count()
    )
    norms = counts.groupBy("project_code").agg(
        F.sqrt(F.sum(F.pow("count", 2))).alias("length")
    )
    weight = (F.col("count") / F.col("length")).alias("weight")
    return counts.join(norms, "project_code").select("project_code", "skill", weight)


def _grid_cell(n_steps: int) -> Column:
    """Quantize a unit vector to a grid cell, which has at most ``n_steps**2`` nonzero entries."""
    step = F.floor(F.col("weight") * n_steps)
    return F.sort_array(
        F.collect_list(F.when(step > 0, F.struct("skill", step.alias("step"))))
    )


class ProfileTree:
    """Packed R-tree over the ``profiles`` of projects with a team, indexed by ``place``."""

    def __init__(self, profiles: DataFrame, team_sizes: DataFrame):
        self.profiles = materialize(profiles)
        cells = materialize(
            self.profiles.groupBy("project_code")
            .agg(F.array(*map(_grid_cell, _GRID_STEPS)).alias("cells"))
            .join(team_sizes, "project_code", "left")
            .withColumn("n_team", or_zero("n_team"))
        )
        # A project without a team is not indexed; it searches from the next indexed position.
        has_team = (F.col("n_team") > 0).cast("int")
        ordered = with_running_total(
            cells, "place", has_team, [], ["cells", "project_code"]
        )
        ordered = ordered.select(
            "project_code", "n_team", (F.col("place") - has_team).alias("place")
        )
        self.line, (self.n_places,) = materialize_with_metrics(
            ordered, or_zero(F.sum(has_team))
        )
        self.sources = self.line.filter(F.col("n_team") > 0)
        indexed_profiles = self.profiles.join(self.sources, "project_code")
        self._leaves = materialize(indexed_profiles.select("place", "skill", "weight"))

    def _boxes(self, width: int) -> DataFrame:
        """Return per-skill weight bounds for each box of ``width`` positions, keyed by its start."""
        weight, position = F.col("weight"), F.col("place")
        if width == 1:
            return self._leaves.select(
                "place", "skill", weight.alias("low"), weight.alias("high")
            )
        in_all_profiles = F.col("n_holders") == F.least(
            F.lit(width), self.n_places - position
        )
        return (
            self._leaves.groupBy((position - position % width).alias("place"), "skill")
            .agg(
                F.min(weight).alias("low"),
                F.max(weight).alias("high"),
                F.count("*").alias("n_holders"),
            )
            .select(
                "place",
                "skill",
                F.when(in_all_profiles, F.col("low")).alias("low"),
                "high",
            )
        )

    def _above_bar(self, visits: DataFrame, width: int) -> DataFrame:
        """Keep project-box pairs whose ``similarity`` upper bound exceeds the ``bar`` threshold.

        The bound is exact at width 1.
        """
        weights = skew_aware_join(
            visits, self.profiles, "project_code", "inner", spread_by="place"
        )
        weight = F.col("weight")
        low = or_zero("low")
        high = or_zero("high")
        gap = F.greatest(low - weight, weight - high, F.lit(0.0))
        # For unit vectors, cosine similarity equals both the dot product and 1 - distance**2 / 2.
        upper_bound = F.least(F.sum(weight * high), 1 - F.sum(gap * gap) / 2)
        return materialize(
            skew_aware_join(
                weights,
                self._boxes(width),
                ["place", "skill"],
                spread_by="project_code",
            )
            .groupBy("project_code", "n_team", "bar", "place")
            .agg(upper_bound.alias("similarity"))
            .filter(F.col("similarity") > F.col("bar"))
        )

    def _visits(self, queries: DataFrame, offsets: range) -> DataFrame:
        positions = F.explode(F.array(*(F.col("place") + offset for offset in offsets)))
        visits = queries.select(
            "project_code", "n_team", "bar", positions.alias("place")
        )
        return visits.filter(F.col("place").between(0, self.n_places - 1))

    def neighbours(self) -> DataFrame:
        """Return each project's nearby index positions that have a positive ``similarity``."""
        queries = self.line.withColumn("bar", F.lit(0.0))
        return self._above_bar(
            self._visits(queries, range(-_NEIGHBOURS, _NEIGHBOURS + 1)), 1
        )

    def search(self, thresholds: DataFrame) -> DataFrame:
        """Find all index positions whose similarity exceeds each project's ``bar`` (default 0)."""
        queries = self.line.join(thresholds, "project_code", "left").fillna(
            {"bar": 0.0}
        )
        frontier = queries.filter(F.col("bar") < 1).withColumn(
            "place", F.lit(0).cast("bigint")
        )
        widths = [1]
        while widths[0] * _FAN_OUT < self.n_places:
            widths.insert(0, widths[0] * _FAN_OUT)
        for width in widths:
            frontier = self._above_bar(
                self._visits(frontier, range(0, width * _FAN_OUT, width)), width
            )
        return frontier


def _top_k_per_project(candidates: DataFrame, k: int) -> DataFrame:
    dedup_order = ["similarity", "n_source_tasks", "source_project_code"]
    deduplicated = latest_per_key(
        candidates, ["project_code", "employee_code"], dedup_order
    )
    rank_order = [F.desc("similarity"), F.desc("n_source_tasks"), "employee_code"]
    return top_k_per_group(deduplicated, ["project_code"], rank_order, k)


def _find_external_candidates(
    matches: DataFrame, tree: ProfileTree, members: DataFrame, k: int
) -> DataFrame:
    """Return at least the ``k`` most experienced external candidates each similar project has.

    A target team of size n excludes at most n employees, so only the top n + k members of each
    source project are joined, regardless of its size.
    """
    sources = tree.sources.select(
        "place",
        F.col("project_code").alias("source_project_code"),
        F.col("n_team").alias("size"),
    )
    n_candidates = F.least("size", F.col("n_team") + k)
    lookups = (
        skew_aware_join(matches, sources, "place", "inner", spread_by="project_code")
        .filter(F.col("project_code") != F.col("source_project_code"))
        .withColumn("seat", F.explode(F.sequence(F.lit(0), n_candidates - 1)))
        .select("project_code", "source_project_code", "similarity", "seat")
    )
    source_members = members.withColumnsRenamed(
        {"project_code": "source_project_code", "n_tasks": "n_source_tasks"}
    )
    candidates = skew_aware_join(
        lookups,
        source_members,
        ["source_project_code", "seat"],
        "inner",
        "project_code",
    )
    join_keys = ["project_code", "employee_code"]
    external = skew_aware_join(
        candidates,
        members.select(join_keys),
        join_keys,
        "left_anti",
        "source_project_code",
    )
    return external.drop("seat")


def _build_suggestions(
    tasks: DataFrame, employees: DataFrame, k: int, tolerance: float
) -> DataFrame:
    teams = aggregate_assignee_workloads(tasks, employees).filter("on_team")
    teams = teams.select("project_code", "employee_code", "n_tasks")
    by_experience = [F.desc("n_tasks"), "employee_code"]
    members = materialize(
        with_row_index(teams, "seat", ["project_code"], by_experience)
    )
    team_sizes = members.groupBy("project_code").agg(F.count("*").alias("n_team"))
    tree = ProfileTree(build_project_profiles(tasks), team_sizes)

    initial_top_k = materialize(
        _top_k_per_project(
            _find_external_candidates(tree.neighbours(), tree, members, k), k
        )
    )
    threshold = (F.col("similarity") + tolerance).alias("bar")
    matches = tree.search(
        initial_top_k.filter(F.col("rank") == k).select("project_code", threshold)
    )
    candidates = initial_top_k.drop("rank").unionByName(
        _find_external_candidates(matches, tree, members, k)
    )
    source_cols = ["source_project_code", "n_source_tasks", "similarity"]
    return _top_k_per_project(candidates, k).select(
        "project_code", "rank", "employee_code", *source_cols
    )


def suggest_reinforcements(
    tasks: DataFrame, employees: DataFrame, k: int = 3, tolerance: float = TOLERANCE
) -> DataFrame:
    """Suggest ``k`` active employees outside each project's team, from its most similar projects.

    The ``similarity`` at each rank is the exact cosine similarity of the two profiles, and at most
    ``tolerance`` below the optimum for that rank. A project gets fewer than ``k`` rows only if too
    few external employees work on projects that share a skill with it.
    """
    with only_tiny_broadcasts(tasks.sparkSession):
        return materialize(_build_suggestions(tasks, employees, k, tolerance))
