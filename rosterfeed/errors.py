"""Custom exceptions raised by rosterfeed jobs."""


class RosterfeedError(Exception):
    """Base class for all rosterfeed exceptions."""


class SchemaError(RosterfeedError):
    """A source table is missing a declared column or has a column type mismatch."""


class SettingsError(RosterfeedError):
    """A setting is unknown or malformed."""


class TermError(RosterfeedError):
    """No term was specified and the code table does not define exactly one current term."""


class AmbiguousLookupError(RosterfeedError):
    """A lookup returned multiple distinct values in strict mode, where at most one is allowed."""


class LineTooLongError(RosterfeedError):
    """An exported line exceeds the downstream consumer's length limit in strict mode."""


class HeaderError(RosterfeedError):
    """A delivered feed does not start with the header defined by its layout."""


class PathError(RosterfeedError):
    """A file or directory path is invalid for the requested operation."""


class TableError(RosterfeedError):
    """A stored table does not exist or the requested change cannot be applied to it."""


class StepError(RosterfeedError):
    """A named job step failed. The original exception is chained as the cause."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step
