"""Errors raised before or while a job runs."""

from __future__ import annotations


class PipelineError(Exception):
    """Base class of every error this package raises on purpose."""


class SourceReadError(PipelineError):
    """A source file or folder does not exist or cannot be read."""

    def __init__(self, path: str, reason: str = "not found") -> None:
        super().__init__(f"cannot read source at {path}: {reason}")
        self.path = path


class SchemaMismatchError(PipelineError):
    """A source lacks columns that reconciliation requires."""

    def __init__(self, source: str, missing: list[str] | tuple[str, ...]) -> None:
        cols = ", ".join(missing)
        super().__init__(f"source '{source}' is missing required column(s): {cols}")
        self.source = source
        self.missing = tuple(missing)


class MultipleSchemaErrors(PipelineError):
    """Several sources failed the schema check; one message per failing source."""

    def __init__(self, errors: list[SchemaMismatchError]) -> None:
        super().__init__("; ".join(str(e) for e in errors))
        self.errors = list(errors)


class DuplicateKeyError(PipelineError):
    """A keyed source holds null or repeated key values."""

    def __init__(self, source: str, key: str, n_violations: int) -> None:
        super().__init__(
            f"source '{source}' has {n_violations} null or repeated value(s) in key column '{key}'"
        )
        self.source = source
        self.key = key
        self.n_violations = n_violations


class DamagedLineError(PipelineError):
    """A text file holds a line with more values than its header names."""

    def __init__(self, file: str, line: str) -> None:
        self.file = file
        self.line = line
        super().__init__(f"{file}: a line has more values than the header: {line[:200]}")
