"""Exceptions for expected job failures, so that a scheduler can distinguish them from crashes."""

from collections.abc import Mapping


class StaffmartError(Exception):
    """Base class for all expected job failures."""


class SetupError(StaffmartError):
    """A required session setting is missing or a table is in the wrong state for the job."""


class SourceError(StaffmartError):
    """The input is missing or contains no loadable data."""


class IncompleteWarehouseError(StaffmartError):
    """Some star-schema tables are unusable; ``problems`` maps each one to its state."""

    def __init__(self, root: str, problems: Mapping[str, str]):
        self.problems = dict(problems)
        details = ", ".join(
            f"{table} is {state}" for table, state in self.problems.items()
        )
        super().__init__(f"the warehouse at {root} is incomplete: {details}")


class MismatchError(StaffmartError):
    """A job's output does not reconcile with its input."""


class ConvergenceError(StaffmartError):
    """A model fit reached its iteration limit without converging."""


def require_equal(subject: str, expected: object, actual: object) -> None:
    """Raise :class:`MismatchError` unless ``actual`` equals ``expected``."""
    if expected != actual:
        raise MismatchError(f"{subject}: expected {expected}, found {actual}")
