"""HTTP status checks. A null status (no response) fails both checks."""

from pyspark.sql import Column


def passes_no_error(status: Column) -> Column:
    """Accept any status except a 4xx or 5xx error. Used for downloads."""
    return status.isNotNull() & ~status.between(400, 599)


def passes_only_200(status: Column) -> Column:
    """Accept only status 200. Used for searches."""
    return status.eqNullSafe(200)
