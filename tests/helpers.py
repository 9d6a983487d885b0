"""Helpers for building small test inputs. All addresses, log lines and URLs are synthetic."""

import contextlib
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmill.sources.tables import SCHEMAS

# Two hours before daylight saving time starts in New York.
BASE_TIME = datetime(2024, 3, 10)

# Covers the same time of day on two dates, two UTC offsets, the first and last hour, an unreported
# status code and a malformed line.
SMALL_LOG = [
    '172.16.10.21 [05/Jan/2024:09:15:42 +0800] "GET /shop/item/view HTTP/1.1" 200 512 10',
    '172.16.10.21 [05/Jan/2024:09:15:42 +0800] "GET /shop/item/view HTTP/1.1" 200 512 20',
    '172.16.10.22 [06/Jan/2024:09:15:42 +0800] "GET /shop/item/view HTTP/1.1" 404 128 30',
    '172.16.10.22 [05/Jan/2024:10:00:00 +0800] "GET /shop/item/view HTTP/1.1" 200 512 100',
    '172.16.10.21 [05/Jan/2024:00:00:00 +0800] "POST /shop/cart/add HTTP/1.1" 400 64 5',
    '172.16.10.23 [05/Jan/2024:23:59:59 -0500] "POST /shop/cart/add HTTP/1.1" 500 64 8',
    "not a log line",
]


def at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def make_log_line(
    ip: str = "10.0.0.1",
    day: str = "05/Jan/2024",
    time: str = "09:15:42",
    offset: str = "+0800",
    url: str = "/a/b",
    tail: str = "200 512 30",
) -> str:
    """Build a log line, using valid defaults for any fields not given."""
    return f'{ip} [{day}:{time} {offset}] "GET {url} HTTP/1.1" {tail}'


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings; missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_access_log_rows(lines: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    """Build ``access_log`` rows with consecutive IDs from raw lines."""
    return [
        (line_id, "web", BASE_TIME, line)
        for line_id, line in enumerate(lines, first_id)
    ]


def make_access_log_df(
    spark: SparkSession, lines: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    """Build an ``access_log`` DataFrame from raw lines."""
    return make_df(spark, SCHEMAS["access_log"], make_access_log_rows(lines, first_id))


def make_request_rows(overrides: Iterable[Mapping]) -> list[dict]:
    """Build ``requests`` rows with consecutive IDs, applying each override to the defaults."""
    defaults = {
        "server_name": "app",
        "logged_at": BASE_TIME,
        "ip": "10.0.0.1",
        "http_method": "GET",
        "url": "a",
        "status": "200",
        "body_bytes": 100,
        "response_time": 10,
    }
    return [
        {
            "request_id": n,
            "shipped_at": override.get("logged_at") or BASE_TIME,
            **defaults,
            **override,
        }
        for n, override in enumerate(overrides)
    ]


def make_requests_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build a ``requests`` DataFrame using ``make_request_rows``."""
    return make_df(spark, SCHEMAS["requests"], make_request_rows(overrides))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_rows(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(tuple(row) for row in df.collect())


def write_log(path: Path, lines: Iterable[str]) -> str:
    """Write a log file and return its path."""
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_report_texts(folder: Path) -> dict[str, str]:
    """Return the exact contents of each report file in ``folder``, keyed by file name."""
    return {file.name: file.read_bytes().decode() for file in folder.glob("*.txt")}


def snapshot_file_versions(folder: Path) -> dict[Path, tuple[int, int]]:
    """Return the inode and mtime of each file under ``folder``, for detecting rewrites."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


def count_stored_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including unreferenced files."""
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing ``except Exception`` handlers."""


@contextlib.contextmanager
def stopping_at(
    owner: object,
    function: str,
    call: int = 1,
    when: Callable[..., bool] = lambda *_: True,
) -> Iterator[None]:
    """Inject and expect a crash before the ``call``-th call whose arguments satisfy ``when``."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def crash_or_delegate(*args, **kwargs):
        if when(*args) and next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, crash_or_delegate), pytest.raises(
        SimulatedCrash
    ):
        yield
