"""Exceptions raised by Tideline."""


class TidelineError(Exception):
    """Base class of all library errors."""


class ConfigurationError(TidelineError):
    """A setting is missing or invalid."""


class CatalogMismatchError(TidelineError):
    """A table or column declared in the catalog does not exist."""


class LoadRejectedError(TidelineError):
    """A batch violated a declared constraint, so neither its rows nor its cursor were committed."""


class ConcurrentCommitError(TidelineError):
    """Another writer modified the table after this writer read it."""


class VerificationError(TidelineError):
    """Written rows do not match the source control totals."""


class ServiceError(TidelineError):
    """A CRM request was rejected or still failed after all retries."""
