"""Exceptions and warnings raised by crewlens."""


class CrewlensError(Exception):
    """Base class for all crewlens errors."""


class InputError(CrewlensError):
    """An input is missing, unreadable, empty or malformed."""


class IntegrityError(CrewlensError):
    """A write would violate a unique, not-null or foreign-key constraint."""


class StageError(CrewlensError):
    """A pipeline stage failed. Data written by earlier stages is intact."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class ConvergenceWarning(RuntimeWarning):
    """A model fit reached its iteration limit. The result is usable but not optimal."""
