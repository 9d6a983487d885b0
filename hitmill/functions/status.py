"""HTTP status code classification. Codes are compared as strings, without normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTP_OK = "200"
HTTP_NOT_FOUND = "404"

# Status codes included in the status report, in output order.
REPORTED_STATUS_CODES = ("200", "400", "404")


def is_client_error(status: Column) -> Column:
    """Check whether the status code is a client error (4xx)."""
    return status.startswith("4")


def is_server_error(status: Column) -> Column:
    """Check whether the status code is a server error (5xx)."""
    return status.startswith("5")


def status_class(status: Column) -> Column:
    """Return ``1xx`` to ``5xx`` for a well-formed status code, otherwise ``other``."""
    class_label = F.concat(F.substring(status, 1, 1), F.lit("xx"))
    return F.when(status.rlike(r"^[1-5]\d\d\z"), class_label).otherwise("other")
