"""Checks for the unique, not-null and foreign-key constraints that plain files do not enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.errors import IntegrityError
from crewlens.functions.expressions import or_zero
from crewlens.runtime.session import create_local_dataframe
from crewlens.runtime.skew import skew_aware_join
from crewlens.schemas import Table

# Columns that must be non-null and unique, keyed by table and rule name prefix.
IDENTIFIERS = {
    "tasks": {"id": "task_id", "key": "task_key"},
    "employees": {"id": "employee_id", "key": "employee_code", "name": "employee_name"},
    "projects": {"id": "project_id", "key": "project_code", "name": "project_name"},
}

RULES = [
    (table, f"{prefix}_{violation_type}")
    for table, identifiers in IDENTIFIERS.items()
    for prefix in identifiers
    for violation_type in ("null", "repeated")
] + [("tasks", f"{target}_unknown") for target in ("project", "assignee", "candidate")]


def _unpivot_identifiers(df: DataFrame, table_name: str) -> DataFrame:
    values = [
        F.struct(
            F.lit(prefix).alias("word"), F.col(column).cast("string").alias("value")
        )
        for prefix, column in IDENTIFIERS[table_name].items()
    ]
    return df.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*values)))


def _find_invalid_identifiers(tables: dict[str, DataFrame]) -> DataFrame:
    identifier_dfs = (_unpivot_identifiers(df, name) for name, df in tables.items())
    is_null = F.col("value").isNull()
    return (
        reduce(DataFrame.unionByName, identifier_dfs)
        .groupBy("table_name", "word", "value")
        .agg(F.count("*").alias("n_rows"))
        .filter(is_null | (F.col("n_rows") > 1))
        .select(
            "table_name",
            F.concat("word", F.when(is_null, "_null").otherwise("_repeated")).alias(
                "rule"
            ),
            F.lit(None).cast("string").alias("task_key"),
            F.array_compact(F.array("value")).alias("offending_keys"),
            "n_rows",
        )
    )


def _find_dangling_references(
    tasks: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    def build_reference(rule: str, codes: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"), F.array_distinct(codes).alias("codes")
        )

    def select_parent_keys(df: DataFrame, column: str, *rules: str) -> DataFrame:
        return df.select(
            F.explode(F.lit(list(rules))).alias("rule"), F.col(column).alias("code")
        )

    references = F.array(
        build_reference("project_unknown", F.array("project_code")),
        build_reference("assignee_unknown", F.array("assignee_code")),
        build_reference("candidate_unknown", F.col("candidates.employee_code")),
    )
    foreign_keys = (
        tasks.select("task_key", F.inline(references))
        .withColumn("code", F.explode("codes"))
        .filter(F.col("code").isNotNull())
    )
    parent_keys = select_parent_keys(
        projects, "project_code", "project_unknown"
    ).unionByName(
        select_parent_keys(
            employees, "employee_code", "assignee_unknown", "candidate_unknown"
        )
    )
    # Task keys may be duplicated. Rows with the same key and codes each emit every missing code
    # once, so dividing by the number of missing codes gives the row count.
    return (
        skew_aware_join(foreign_keys, parent_keys, ["rule", "code"], "left_anti")
        .groupBy("rule", "task_key", "codes")
        .agg(
            F.sort_array(F.collect_set("code")).alias("offending_keys"),
            F.count("*").alias("n"),
        )
        .withColumn(
            "n_rows", (F.col("n") / F.array_size("offending_keys")).cast("bigint")
        )
        .select(
            F.lit("tasks").alias("table_name"),
            "rule",
            "task_key",
            "offending_keys",
            "n_rows",
        )
    )


def find_violations(
    tasks: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return every constraint violation with its offending keys and affected row count.

    Foreign-key violations also include the referencing task's key. Null foreign keys are allowed.
    """
    tables = {"tasks": tasks, "employees": employees, "projects": projects}
    return _find_invalid_identifiers(tables).unionByName(
        _find_dangling_references(tasks, employees, projects)
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Count offending rows and distinct values per rule, including rules with no violations."""
    violation_counts = (
        violations.select(
            "*", F.posexplode_outer("offending_keys").alias("index", "value")
        )
        .groupBy("table_name", "rule")
        .agg(
            F.sum(F.when(or_zero("index") == 0, F.col("n_rows"))).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
        )
    )
    tables, rules = zip(*RULES)
    all_rules = create_local_dataframe(
        violations.sparkSession, table_name=tables, rule=rules
    )
    return all_rules.join(violation_counts, ["table_name", "rule"], "left").fillna(0)


def validate_integrity(
    tasks: DataFrame, employees: DataFrame, projects: DataFrame
) -> None:
    """Raise ``IntegrityError`` if an identifier, project or assignee constraint is violated.

    The error lists up to five violations. Candidates are only suggestions, so an unknown candidate
    never blocks a write.
    """
    violations = find_violations(tasks, employees, projects)
    sample_violations = violations.filter(F.col("rule") != "candidate_unknown").take(5)
    if sample_violations:
        messages = (
            f"{row.table_name} {row.rule} {row.offending_keys}"
            for row in sample_violations
        )
        raise IntegrityError(f"write refused: {'; '.join(messages)}")


def column_counts(df: DataFrame, table: Table) -> DataFrame:
    """Count rows, nulls, empty values and array elements per column, for table reconciliation."""

    def build_counts(name: str, data_type: str) -> Column:
        n_entries = (
            F.array_size(name)
            if data_type.startswith("array")
            else F.lit(None).cast("int")
        )
        is_empty = F.col(name) == "" if data_type == "string" else n_entries == 0
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.count_if(is_empty).alias("n_empty"),
            or_zero(F.sum(n_entries)).alias("n_entries"),
        )

    column_stats = F.array(
        *(build_counts(name, data_type) for name, data_type in table.columns.items())
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
