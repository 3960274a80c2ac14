"""Task history as validity intervals (SCD Type 2) of consecutive deliveries with the same state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import with_row_index, with_running_total

STATE_COLUMNS = ("status", "assignee_code", "project_code")


def build_task_intervals(deliveries: DataFrame) -> DataFrame:
    """Collapse deliveries, in fetch order, into one row per ``task_key`` and interval (``spell``).

    Expects deduplicated deliveries. An interval runs from its first fetch to the start of the next
    interval. ``added_seconds`` is the change in logged time since the end of the previous interval
    or, for the first interval, since its own start. Adjacent rows are matched with a self-join on
    their index instead of a window, so a task with many deliveries does not skew one partition.
    """
    state = F.struct(*STATE_COLUMNS)
    seconds = F.col("spent_seconds").cast("decimal(20,0)")
    order_by = ["fetched_at", "delivery_id"]
    indexed = materialize(with_row_index(deliveries, "place", ["task_key"], order_by))
    previous = indexed.select("task_key", F.col("place") + 1, state, seconds)
    previous = previous.toDF("task_key", "place", "state_before", "seconds_before")
    with_previous = indexed.join(previous, ["task_key", "place"], "left")
    state_changed = (~state.eqNullSafe(F.col("state_before"))).cast("int")
    delta_seconds = seconds - F.coalesce("seconds_before", seconds)
    intervals = materialize(
        with_running_total(
            with_previous, "spell", state_changed, ["task_key"], ["place"]
        )
        .groupBy("task_key", F.col("spell").cast("int").alias("spell"), *STATE_COLUMNS)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.count("*").alias("n_deliveries"),
            F.sum(delta_seconds).try_cast("bigint").alias("added_seconds"),
        )
    )
    ends = intervals.select("task_key", F.col("spell") - 1, "valid_from")
    return intervals.join(
        ends.toDF("task_key", "spell", "valid_to"), ["task_key", "spell"], "left"
    )
