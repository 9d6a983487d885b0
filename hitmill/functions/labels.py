"""Column expressions for report line labels and report file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FILE_STEM_LENGTH = 200


def hour_label(hour: Column) -> Column:
    """Format an hour of day as an unpadded range, from ``0:00-1:00`` to ``23:00-24:00``."""
    return F.concat(
        hour.cast("string"), F.lit(":00-"), (hour + 1).cast("string"), F.lit(":00")
    )


def report_file_name(key: Column) -> Column:
    """Build a sanitized report file name from a URL or IP address.

    The name is never hidden or too long, and cannot escape its directory. Different keys can
    collide, as ``a/b`` and ``a-b`` do; the file then contains both.
    """
    stem = F.replace(F.substring(key, 1, MAX_FILE_STEM_LENGTH), F.lit("/"), F.lit("-"))
    # In Java, \w is ASCII only, and several times faster than the equivalent explicit ranges.
    sanitized_stem = F.regexp_replace(stem, r"[^\w.-]", "_")
    visible_stem = F.regexp_replace(sanitized_stem, r"^(?=[._]|\z)", "k")
    return F.concat(visible_stem, F.lit(".txt"))
