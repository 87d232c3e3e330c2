"""Exception types that callers can handle separately."""


class ReconciliationError(RuntimeError):
    """Raised when the output a job reads back does not reconcile with its input."""


class NoTrainingDataError(ValueError):
    """Raised when a model is fitted on an empty dataset."""


def reconcile(check_name: str, actual: object, expected: object) -> None:
    """Raise `ReconciliationError` if a control total differs from its expected value."""
    if actual != expected:
        raise ReconciliationError(f"{check_name}: found {actual}, expected {expected}")
