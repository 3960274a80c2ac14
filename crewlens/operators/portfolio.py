"""Project portfolio metrics: completion forecasts and effort compared with other projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_empty_string, or_zero
from crewlens.functions.skills import skill_set
from crewlens.functions.tasks import SECONDS_PER_HOUR, is_open, open_cost
from crewlens.operators.capacity import MONTHLY_HOURS
from crewlens.operators.history import active_employees
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import skew_aware_join, with_running_totals


def aggregate_assignee_workloads(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate task counts and open hours per project and assignee, including null assignees.

    ``on_team`` flags the project's team: active employees assigned to any of its tasks. An open
    task contributes its stored estimate, or 0 if that is null or negative. Tasks without a project
    are excluded.
    """
    workloads = materialize(
        tasks.filter(F.col("project_code").isNotNull())
        .groupBy("project_code", F.col("assignee_code").alias("employee_code"))
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_if(is_open()).alias("n_open_tasks"),
            F.sum(open_cost()).alias("open_hours"),
        )
    )
    active = active_employees(employees).select(
        "employee_code", F.lit(True).alias("on_team")
    )
    flagged = skew_aware_join(
        workloads, active, "employee_code", spread_by="project_code"
    )
    return flagged.fillna({"on_team": False})


def _hours_until_done(loads: DataFrame) -> DataFrame:
    """Compute the working hours until every team member finishes their ``load``, per project.

    Employees split their time equally across projects. When a load completes, the employee has
    therefore finished all smaller loads and spent that load's hours on each larger one.
    """
    totals = {"finished_hours": F.col("load"), "n_finished": F.lit(1)}
    cumulative = with_running_totals(
        loads, totals, ["employee_code"], ["load", "project_code"]
    )
    counts = loads.groupBy("employee_code").agg(F.count("*").alias("n_loads"))
    elapsed = F.col("finished_hours") + (
        F.col("n_loads") - F.col("n_finished")
    ) * F.col("load")
    return (
        skew_aware_join(
            cumulative, counts, "employee_code", "inner", spread_by="project_code"
        )
        .groupBy("project_code")
        .agg(F.max(elapsed).alias("elapsed_hours"))
    )


def forecast_completion(
    tasks: DataFrame, employees: DataFrame, monthly_hours: float = MONTHLY_HOURS
) -> DataFrame:
    """Forecast months to completion for each project with open tasks; null if it has no team.

    A task is allocated to its assignee if they are on the team, and otherwise split equally across
    the team. Each employee splits ``monthly_hours`` equally across the projects where they still
    have work.
    """
    workloads = aggregate_assignee_workloads(tasks, employees)
    unowned_hours = F.when(~F.col("on_team"), F.col("open_hours"))
    projects = materialize(
        workloads.groupBy("project_code")
        .agg(
            F.sum("n_open_tasks").alias("n_open_tasks"),
            F.sum("open_hours").alias("open_hours"),
            or_zero(F.sum(unowned_hours)).alias("unowned_hours"),
            F.count_if("on_team").alias("n_team"),
        )
        .filter(F.col("n_open_tasks") > 0)
    )
    shared_hours = projects.select(
        "project_code", F.try_divide("unowned_hours", "n_team").alias("part")
    )
    load = (F.col("open_hours") + F.col("part")).alias("load")
    loads = materialize(
        skew_aware_join(
            workloads.filter("on_team"),
            shared_hours,
            "project_code",
            "inner",
            "employee_code",
        )
        .select("project_code", "employee_code", load)
        .filter(F.col("load") > 0)
    )
    months = F.when(F.col("n_team") > 0, or_zero("elapsed_hours") / monthly_hours)
    forecast = projects.join(_hours_until_done(loads), "project_code", "left")
    return forecast.select(*projects.columns, months.alias("months_to_finish"))


def compare_with_peers(tasks: DataFrame) -> DataFrame:
    """Compare time spent on each project's finished tasks with the mean of their peer tasks.

    Peers are finished tasks in other projects with the same issue type and skill set. Only tasks
    with logged time are included, and tasks without peers are not compared.
    """
    peer_keys = ["issue_type", "wanted"]
    is_eligible = (
        ~is_open() & F.col("project_code").isNotNull() & (F.col("spent_seconds") > 0)
    )
    finished = tasks.filter(is_eligible).select(
        "task_id",
        "project_code",
        or_empty_string("issue_type").alias("issue_type"),
        skill_set(F.col("skills.skill")).alias("wanted"),
        # Use whole numbers so that subtracting a project's sum from the total is exact.
        F.col("spent_seconds").cast("decimal(20,0)").alias("seconds"),
    )
    project_totals = materialize(
        finished.groupBy("project_code", *peer_keys).agg(
            F.count("*").alias("n_own"), F.sum("seconds").alias("own_seconds")
        )
    )
    overall_totals = materialize(
        project_totals.groupBy(*peer_keys).agg(
            F.sum("n_own").alias("n_all"), F.sum("own_seconds").alias("total")
        )
    )
    peers = skew_aware_join(
        project_totals, overall_totals, peer_keys, "inner", spread_by="project_code"
    ).select(
        "project_code",
        *peer_keys,
        (F.col("n_all") - F.col("n_own")).alias("n_peers"),
        (F.col("total") - F.col("own_seconds")).alias("peer_seconds"),
    )
    peers = materialize(peers.filter(F.col("n_peers") > 0))

    seconds = F.col("seconds")
    n_peers = F.col("n_peers")
    peer_seconds = F.col("peer_seconds")
    actual = F.sum(F.when(n_peers.isNotNull(), seconds)).cast("double")
    expected = F.sum(peer_seconds.cast("double") / n_peers)
    return (
        skew_aware_join(
            finished, peers, ["project_code", *peer_keys], spread_by="task_id"
        )
        .groupBy("project_code")
        .agg(
            F.count("*").alias("n_finished"),
            F.count(n_peers).alias("n_compared"),
            F.count_if(seconds * n_peers > peer_seconds).alias("n_slower"),
            (or_zero(actual) / SECONDS_PER_HOUR).alias("actual_hours"),
            (or_zero(expected) / SECONDS_PER_HOUR).alias("expected_hours"),
            (actual / expected).alias("effort_ratio"),
        )
    )
