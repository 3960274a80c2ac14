"""Streaming ingestion of pages and single-issue deliveries into the store.

Each task records its source revision and is overwritten only by a higher one. Late rows, duplicates
and batches replayed after a restart therefore all converge to the same table state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.clock import Clock
from crewlens.operators.pages import filter_tracked_pages, unpack_pages
from crewlens.runtime.scratch import materialize
from crewlens.sources.store import Store
from crewlens.stages import merge_feed, merge_pages, merge_sources
from crewlens.streaming.batches import for_each_batch


def page_ingest(
    pages: DataFrame, tracked: DataFrame, store: Store, clock: Clock | None = None
) -> DataStreamWriter:
    """Upsert tasks, employees and projects from a stream of pages.

    If ``clock`` is omitted, each batch is timestamped with its processing time.
    """

    def merge_batch(batch: DataFrame) -> None:
        page_issues = materialize(unpack_pages(filter_tracked_pages(batch, tracked)))
        merge_pages(store, page_issues, clock or Clock.current())

    return for_each_batch(pages, merge_batch)


def task_upserts(
    feed: DataFrame, store: Store, clock: Clock | None = None
) -> DataStreamWriter:
    """Upsert tasks from a stream of deliveries, timestamped as in ``page_ingest``."""
    return for_each_batch(
        feed, lambda batch: merge_feed(store, batch, clock or Clock.current())
    )


def reconciled_ingest(
    pages: DataFrame,
    feed: DataFrame,
    tracked: DataFrame,
    store: Store,
    clock: Clock | None = None,
) -> DataStreamWriter:
    """Upsert pages and deliveries into one store, keeping the most recently fetched version.

    Both streams run as one query, giving the store a single writer and a single checkpoint.
    """

    def merge_batch(batch: DataFrame) -> None:
        raw_pages, deliveries = (
            batch.filter(F.col(source).isNotNull()).select(f"{source}.*")
            for source in ("page", "delivery")
        )
        page_issues = unpack_pages(filter_tracked_pages(raw_pages, tracked))
        merge_sources(store, page_issues, deliveries, clock or Clock.current())

    combined_stream = pages.select(F.struct("*").alias("page")).unionByName(
        feed.select(F.struct("*").alias("delivery")), allowMissingColumns=True
    )
    return for_each_batch(combined_stream, merge_batch)
