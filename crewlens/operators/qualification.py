"""Find employees who meet a task's skill requirements without a task-employee cross join.

For each required skill set, employees with all of its skills are indexed in Z-order to cluster
similar skill levels. Ranges of 8, 64, 512... rows form blocks with min/max statistics per skill.
A lookup accepts a whole block if its minimums meet the requirements, prunes it if its maximums
do not, and otherwise descends into its eight child blocks. Each step down is an equi-join, so
the cost scales with the boundary of the qualifying region rather than the number of employees.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import (
    list_length,
    evaluate_once,
    or_empty_string,
    or_zero,
)
from crewlens.functions.skills import (
    MAX_SKILL_LEVEL,
    meets_skill_requirements,
    rated_skills,
    get_skill_rating,
    required_level,
)
from crewlens.operators.capacity import MONTHLY_HOURS
from crewlens.operators.history import active_employees
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import (
    skew_aware_join,
    with_row_index,
    repartition_small_scan,
)

_BITS_PER_LEVEL = 3
_Z_ORDER_BITS = 36


def skilled_staff(employees: DataFrame) -> DataFrame:
    """Return active employees with at least one skill; only they can qualify for a task."""
    return active_employees(employees).filter(list_length("skills") > 0)


def with_requirements(tasks: DataFrame, hours: Column) -> DataFrame:
    """Add ``wanted`` (required skills) and ``needs`` (level per skill, then hours) to each task."""
    levels = F.transform("wanted", lambda skill: required_level(F.col("skills"), skill))
    with_skills = tasks.withColumn("wanted", rated_skills(F.col("skills"), "hours"))
    return with_skills.withColumn("needs", F.array_append(levels, hours.cast("double")))


def _z_order(shares: Column) -> Column:
    """Compute a Z-order value by interleaving the leading bits of values between 0 and 1."""

    def append_bit(z_value: Column, step: Column) -> Column:
        value = F.get(shares, step % F.size(shares))
        clamped = F.greatest(F.least(value, F.lit(1 - 1e-12)), F.lit(0.0))
        return (
            z_value * 2
            + F.floor(clamped * F.pow(2, F.floor(step / F.size(shares)) + 1)) % 2
        )

    steps = F.sequence(F.lit(0), F.lit(_Z_ORDER_BITS - 1))
    return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)


def with_rarest_skill(skill_sets: DataFrame, staff_skills: DataFrame) -> DataFrame:
    """Return each ``wanted`` skill set with its least frequent ``skill`` in ``staff_skills``."""
    skill_counts = materialize(staff_skills.groupBy("skill").count())
    exploded = skill_sets.withColumn("skill", F.explode_outer("wanted"))
    rarest = F.min_by(
        or_empty_string("skill"), F.struct(or_zero("count"), "skill")
    ).alias("skill")
    return (
        skew_aware_join(exploded, skill_counts, "skill", spread_by="wanted")
        .groupBy("wanted")
        .agg(rarest)
    )


def _index_skill_holders(staff: DataFrame, skill_sets: DataFrame) -> DataFrame:
    # Use each set's rarest skill as the join key. Every employee gets "" to match empty sets.
    staff_skills = staff.withColumn("held", rated_skills(F.col("skills"), "level"))
    staff_skills = staff_skills.withColumn(
        "skill", F.explode(F.array_append("held", ""))
    )
    keyed_sets = materialize(with_rarest_skill(skill_sets, staff_skills))
    levels = F.transform(
        "wanted", lambda skill: get_skill_rating(F.col("skills"), "level", skill)
    )
    spare_hours = F.col("spare_hours").cast("double")
    shares = F.array_append(
        F.transform("levels", lambda x: x / MAX_SKILL_LEVEL),
        spare_hours / MONTHLY_HOURS,
    )
    candidates = (
        skew_aware_join(
            staff_skills, keyed_sets, "skill", "inner", spread_by="employee_code"
        )
        .filter(F.size(F.array_except("wanted", "held")) == 0)
        .withColumn("levels", levels)
        .select(
            "wanted",
            "employee_code",
            F.array_append("levels", spare_hours).alias("offers"),
            evaluate_once(shares, _z_order).alias("z"),
        )
    )
    indexed = with_row_index(
        materialize(candidates), "seat", ["wanted"], ["z", "offers", "employee_code"]
    )
    return materialize(indexed.drop("z"))


def _summarize_blocks(staff_index: DataFrame, tree_height: int) -> DataFrame:
    leaf_blocks = staff_index.select(
        "wanted",
        F.lit(0).alias("height"),
        F.col("seat").alias("block"),
        F.lit(1).cast("bigint").alias("n_people"),
        F.col("offers").alias("lowest"),
        F.col("offers").alias("highest"),
    )
    block_keys = ["wanted", "height", "block"]
    ranges = F.sort_array(F.collect_list(F.struct("axis", "lowest", "highest")))
    internal_blocks = (
        staff_index.withColumn(
            "height", F.explode(F.lit(list(range(1, tree_height))).cast("array<int>"))
        )
        .withColumn("block", F.expr(f"shiftright(seat, {_BITS_PER_LEVEL} * height)"))
        .select(*block_keys, F.posexplode("offers").alias("axis", "offer"))
        .groupBy(*block_keys, "axis")
        .agg(
            F.count("*").alias("n_people"),
            F.min("offer").alias("lowest"),
            F.max("offer").alias("highest"),
        )
        .groupBy(*block_keys)
        .agg(F.max("n_people").alias("n_people"), ranges.alias("ranges"))
        .select(*block_keys, "n_people", "ranges.lowest", "ranges.highest")
    )
    parent = F.shiftright("block", _BITS_PER_LEVEL)
    return materialize(
        leaf_blocks.unionByName(internal_blocks).withColumn("parent", parent)
    )


def _meets_requirements(values_col: str) -> Column:
    return F.array_min(
        F.zip_with(values_col, "needs", lambda value, required: value >= required)
    )


@dataclass(frozen=True)
class StaffRoster:
    """Employees indexed by required skill set (``seats``), with min/max statistics (``blocks``)."""

    seats: DataFrame
    blocks: DataFrame
    heights: int

    @classmethod
    def build(cls, staff: DataFrame, requirements: DataFrame) -> "StaffRoster":
        """Index ``staff`` on ``skills`` and ``spare_hours`` per skill set in ``requirements``."""
        staff_index = _index_skill_holders(
            repartition_small_scan(staff), requirements.select("wanted").distinct()
        )
        max_index = staff_index.agg(or_zero(F.max("seat"))).first()[0]
        tree_height = max(1, -(-max_index.bit_length() // _BITS_PER_LEVEL))
        return cls(
            staff_index, _summarize_blocks(staff_index, tree_height), tree_height
        )

    def qualifying_runs(self, requirements: DataFrame, spread_by: str) -> DataFrame:
        """Return disjoint index ranges (``first_seat``, ``n_people``) for each requirement row.

        Together, the ranges cover exactly the employees who meet all of the row's ``needs``.
        """
        ranges = []
        pending = requirements.withColumn("parent", F.lit(0).cast("bigint"))
        for height in reversed(range(self.heights)):
            level_blocks = self.blocks.filter(F.col("height") == height)
            visited = skew_aware_join(
                pending, level_blocks, ["wanted", "parent"], "inner", spread_by
            )
            start_index = F.shiftleft("block", _BITS_PER_LEVEL * height).alias(
                "first_seat"
            )
            full_matches = visited.filter(_meets_requirements("lowest"))
            ranges.append(
                full_matches.select(*requirements.columns, start_index, "n_people")
            )
            possible_matches = visited.filter(
                _meets_requirements("highest") & ~_meets_requirements("lowest")
            )
            pending = possible_matches.select(
                *requirements.columns, F.col("block").alias("parent")
            )
        return reduce(DataFrame.unionByName, ranges)

    def occupants(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add ``employee_code`` and ``offers`` by looking up each row's ``wanted`` and ``seat``."""
        return skew_aware_join(df, self.seats, ["wanted", "seat"], spread_by=spread_by)


def count_qualified_staff(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Count the qualified employees for each task with skill tags.

    Also return the employee code when exactly one qualifies, and whether the assignee qualifies.
    """
    staff = skilled_staff(employees).select("employee_code", "skills")
    tagged_tasks = tasks.filter(list_length("skills") > 0).select(
        "task_key", "assignee_code", "skills"
    )
    tagged_tasks = with_requirements(repartition_small_scan(tagged_tasks), F.lit(0))
    requirement_keys = ["wanted", "needs"]
    requirements = materialize(tagged_tasks.select(*requirement_keys).distinct())

    roster = StaffRoster.build(staff.withColumn("spare_hours", F.lit(0)), requirements)
    counts = (
        roster.qualifying_runs(repartition_small_scan(requirements, "needs"), "needs")
        .groupBy(*requirement_keys)
        .agg(F.sum("n_people").alias("n_qualified"), F.min("first_seat").alias("seat"))
    )
    only_employee = F.when(F.col("n_qualified") == 1, F.col("employee_code")).alias(
        "only_employee_code"
    )
    summary = materialize(
        roster.occupants(counts, "needs").select(
            *requirement_keys, "n_qualified", only_employee
        )
    )

    assignees = staff.toDF("assignee_code", "levels")
    tasks_with_counts = skew_aware_join(tagged_tasks, summary, requirement_keys)
    return skew_aware_join(tasks_with_counts, assignees, "assignee_code").select(
        "task_key",
        or_zero("n_qualified").alias("n_qualified"),
        "only_employee_code",
        meets_skill_requirements(F.col("skills"), F.col("levels")).alias(
            "assignee_qualified"
        ),
    )
