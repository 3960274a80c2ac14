"""Running counts over the feed and the raw pages.

Late rows are included and duplicates are counted once; see ``crewlens.streaming.seen``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.clock import Clock
from crewlens.functions.dates import hour_start
from crewlens.functions.tasks import task_date
from crewlens.operators.issues import flatten_issues, pseudonymize_tasks, unpack_feed
from crewlens.operators.pages import parse_pages
from crewlens.operators.profiles import is_recent
from crewlens.schemas import Table
from crewlens.sources.store import Store
from crewlens.streaming.seen import distinct_total_updates

_TOO_MANY_REQUESTS = 429
_COUNT_COLUMNS = ("n_pages", "n_failed", "n_throttled", "n_issues")

SIGHTINGS = Table(
    "sightings",
    {
        "assignee_code": "string",
        "n_deliveries": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
    },
    key=("assignee_code",),
)

HOURLY_FETCHES = Table(
    "hourly_fetches",
    {"hour_start": "timestamp_ntz"} | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    key=("hour_start",),
)


def sighting_updates(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the delivery count and the first and last task dates for each assignee."""
    activity = (
        pseudonymize_tasks(flatten_issues(unpack_feed(feed)))
        .filter(F.col("assignee_code").isNotNull())
        .withColumns(
            {"n_deliveries": F.lit(1), "first_at": task_date(), "last_at": task_date()}
        )
        .select("delivery_id", *SIGHTINGS.columns)
    )
    aggregations = {"n_deliveries": F.sum, "first_at": F.min, "last_at": F.max}
    return distinct_total_updates(
        activity, "delivery_id", store, SIGHTINGS, aggregations
    )


def read_current_activity(store: Store, clock: Clock) -> DataFrame:
    """Return assignee activity. ``is_active`` is computed on read because it expires over time."""
    return store.read(SIGHTINGS).withColumn(
        "is_active", is_recent(F.col("last_at"), clock)
    )


def fetch_error_updates(pages: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``HOURLY_FETCHES``: page, failure, throttling and issue counts per clock hour."""
    fetches = parse_pages(pages).select(
        "page_id",
        hour_start(F.col("fetched_at")).alias("hour_start"),
        F.lit(1).alias("n_pages"),
        (~F.col("is_good")).alias("n_failed"),
        F.col("http_status").eqNullSafe(_TOO_MANY_REQUESTS).alias("n_throttled"),
        "n_issues",
    )
    return distinct_total_updates(
        fetches, "page_id", store, HOURLY_FETCHES, dict.fromkeys(_COUNT_COLUMNS, F.sum)
    )
