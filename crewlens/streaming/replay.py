"""Run a streaming job on the currently available data, or backfill it from archived tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.runtime.scratch import scratch_path
from crewlens.schemas import Table
from crewlens.sources.pages import land_pages, stream_pages

Job = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class LandingZone:
    """Functions that append rows to a landing directory and read it as a stream."""

    land: Callable[[DataFrame, str], None]
    stream: Callable[[SparkSession, str], DataFrame]


PAGE_LANDING_ZONE = LandingZone(land_pages, stream_pages)


def make_parquet_landing_zone(table: Table) -> LandingZone:
    """Create a landing zone for Parquet files with the table's declared schema."""
    return LandingZone(
        land=lambda df, path: df.write.mode("append").parquet(path),
        stream=lambda spark, path: spark.readStream.schema(table.ddl).parquet(path),
    )


def process_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class Archive:
    """Historical ``rows`` to replay into the ``inbox`` landing zone in ``serial`` column order."""

    rows: DataFrame
    serial: str
    inbox: LandingZone

    def waves(self, n_chunks: int) -> list[DataFrame]:
        """Split the rows into at most ``n_chunks`` consecutive serial ranges of similar size."""
        fractions = [i / n_chunks for i in range(1, n_chunks + 1)]
        quantiles = (
            self.rows.agg(F.percentile_approx(self.serial, fractions, 100)).first()[0]
            or []
        )
        chunks, remaining = [], self.rows
        for boundary in sorted(set(quantiles[:-1])):
            chunks.append(remaining.filter(F.col(self.serial) <= boundary))
            remaining = self.rows.filter(F.col(self.serial) > boundary)
        return [*chunks, remaining]


def replay_archives(
    archives: Sequence[Archive], job: Callable[..., DataStreamWriter], n_chunks: int = 3
) -> None:
    """Backfill a job that takes one stream per archive, replaying every row unmodified.

    Rows are written to the landing zones in chunks. After each round of chunks, the job resumes
    from its checkpoint and stops again, simulating a scheduled run.
    """
    spark = archives[0].rows.sparkSession
    zones = [(archive.inbox, scratch_path(spark, "inbox")) for archive in archives]
    checkpoint_dir = scratch_path(spark, "progress")
    for chunks in zip_longest(*(archive.waves(n_chunks) for archive in archives)):
        for (zone, path), chunk in zip(zones, chunks):
            if chunk is not None:
                zone.land(chunk, path)
        process_available(
            job(*(zone.stream(spark, path) for zone, path in zones)), checkpoint_dir
        )


def replay(
    df: DataFrame, serial_col: str, zone: LandingZone, job: Job, n_chunks: int = 3
) -> None:
    """Backfill a single-stream job using ``replay_archives``."""
    replay_archives([Archive(df, serial_col, zone)], job, n_chunks)
