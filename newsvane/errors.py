"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """A required table, directory or model does not exist."""


class MissingColumnsError(ValueError):
    """An input is missing columns that an operator requires."""


class NotEnoughDataError(ValueError):
    """An input has too few valid rows to produce a meaningful result."""


class NotConvergedError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""


class StageFailedError(RuntimeError):
    """A pipeline stage failed; downstream stages were not started."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
