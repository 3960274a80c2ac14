"""The as-of time for a job, always passed explicitly so that runs are reproducible."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column

from crewlens.functions.dates import to_timestamp_ntz_literal


@dataclass(frozen=True)
class Clock:
    """A fixed, timezone-naive as-of time."""

    now: datetime

    @classmethod
    def current(cls) -> "Clock":
        """Create a clock set to the current local time."""
        return cls(datetime.now())

    @property
    def today(self) -> date:
        """The as-of date."""
        return self.now.date()

    def midnight(self) -> Column:
        """Return the start of the as-of date, used to timestamp stored array entries."""
        return to_timestamp_ntz_literal(self.today)

    def stamp(self) -> Column:
        """Return the audit timestamp for written rows, truncated to seconds."""
        return to_timestamp_ntz_literal(self.now.replace(microsecond=0))


# By default, the built-in jobs report as of the end of the first half of 2025.
DEFAULT_CLOCK = Clock(datetime(2025, 6, 30, 12))
