"""Small synthetic edge-case tables with ties, boundary values and malformed records."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hitmill.sources.tables import SCHEMAS
from tests.helpers import BASE_TIME, make_arrow_table, at, make_log_line

LONG_STEM = "long/" + "x" * 250

IPS = [
    *["10.0.0.1"] * 8,
    *(
        "10.0.0.9",
        "10.0.0.10",
        "010.0.0.9",
        "10.0.1.1",
        "10.0.0.300",
        "255.255.255.255",
    ),
    *("::1", "2001:db8::17", "2001:DB8::17", "a:" * 101 + "1", "a:" * 101 + "2"),
    *("10.0.0.1 ", "unknown", ""),
]
URLS = [
    *["shop/home/index"] * 10,
    *(
        "",
        "a",
        "a/",
        "a/b",
        "a-b",
        "a//b",
        "a/b?x=1&x=2&=3&y#z?w",
        "a/12/3b/007",
        "a#b",
        "a:7",
    ),
    *("../up", "_meta", "a\tb:9\t", "café", "café", "\U0001f6d2", "～", "a b"),
    *("﻿mark", "a%b", "a_b", "k", "x.gz", "09:15:42", LONG_STEM + "1", LONG_STEM + "2"),
]
STATUSES = [
    *["200"] * 6,
    *["404"] * 6,
    "400",
    "401",
    "500",
    "503",
    "4",
    "200 ",
    "",
    "-",
    "200\n",
]
TIMES = [*[10] * 12, 0, 1, 2, 3, 50, 1_000, 60_000, 600_000, 2**32, -5]

# Gaps exactly at, just below and just above the thresholds of the time-based queries.
REQUEST_GAPS = [
    timedelta(minutes=minutes, microseconds=offset_micros)
    for minutes in (*[0] * 12, 1, 1, 1, 5, 10, 30, 60)
    for offset_micros in (0, 0, 1, -1)
]
DELAYS = [timedelta(seconds=s) for s in (0, 0, 0, 5, 300, 600, 600.000001, -1, 700_000)]

NETWORKS = [
    *(
        "10.0.0.0/8",
        "10.0.0.7/24",
        "10.0.0.0/24",
        "10.0.0.10/32",
        "128.0.0.0/01",
        "10.0.1.1/33",
    ),
    *(
        "10.0.1.0",
        "10.0.1.0/24 ",
        "10.0.1.0/24/8",
        "300.0.0.0/0",
        "2001:db8::/32",
        "",
        None,
    ),
]
ROUTES = [
    ("a", "letters", 10, at(hours=3)),
    ("a", "letters", None, at(days=1)),
    ("a/", "folders", 2, at(hours=9)),
    ("a/", "tied", 50, at(hours=9)),
    ("a/b", "pages", 1, at(hours=1)),
    ("a%", "literal", 5, BASE_TIME),
    ("\U0001f6d2", "unrouted", 10, BASE_TIME),
    ("", "everything", 3, at(days=2)),
]


def write_empty_tables(folder: Path) -> Path:
    """Write every table with its schema but no rows."""
    return _write(folder, {name: [] for name in SCHEMAS})


def write_awkward_tables(folder: Path, seed: int = 0) -> Path:
    """Write every table with rows sampled from the edge-case values above."""
    rng = random.Random(seed)
    shipping_times = [
        at(days=-7),
        datetime(2024, 3, 4),
        BASE_TIME,
        datetime(2024, 3, 17),
    ]
    log_rows = [
        (n, rng.choice("xy"), rng.choice(shipping_times), _generate_line(rng))
        for n in range(1_200)
    ]
    log_bytes = "\n".join(line for *_, line in log_rows if line).encode()
    labels = [
        (n, ip, at(days=n % 3), rng.choice([True, False, None]))
        for n, ip in enumerate(IPS)
    ]
    return _write(
        folder,
        {
            "access_log": _with_duplicates(log_rows, rng),
            "requests": _with_duplicates(_generate_requests(rng), rng),
            "log_files": [
                ("a b+c%41.log", b"\xef\xbb\xbf" + log_bytes + b"\r\n\r\xe9"),
                (
                    "b.log.gz",
                    gzip.compress(log_bytes[:999]) + gzip.compress(log_bytes[999:]),
                ),
                ("_hidden=1", log_bytes),
                ("empty.gz", b""),
            ],
            "ip_labels": labels,
            "networks": [
                (n, cidr, rng.choice(["Net", None])) for n, cidr in enumerate(NETWORKS)
            ],
            "routes": [(n, *route) for n, route in enumerate(ROUTES)],
        },
    )


def _generate_requests(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    rows, current_time = [], BASE_TIME
    for request_id in rng.sample(range(10_000), 1_200):
        current_time += rng.choice(REQUEST_GAPS)
        logged_at = (
            current_time if rng.random() < 0.99 else current_time.replace(year=1968)
        )
        ip = rng.choice(IPS)
        url = rng.choice(URLS)
        status = rng.choice(STATUSES)
        response_time = rng.choice(TIMES)
        body_bytes = rng.randrange(1_000)
        if rng.random() < 0.02:
            url = "absurd"
            response_time = 2**63 - 1
            body_bytes = 2**63 - 1
        fields = map(
            maybe_null, (logged_at, ip, "GET", url, status, body_bytes, response_time)
        )
        rows.append(
            (
                request_id,
                rng.choice("aaabc"),
                current_time + rng.choice(DELAYS),
                *fields,
            )
        )
    return rows


def _generate_line(rng: random.Random) -> str | None:
    ip, url = rng.choice(IPS), rng.choice(URLS)
    time = rng.choice(
        ["00:00:00", "00:00:58", "00:00:59", "02:30:00", "23:59:59", "24:00:00"]
    )
    latency = rng.choice(
        ["0", "1", "007", "12.7", "30000000", str(2**63 - 1), str(2**63), "-", ""]
    )
    code = rng.choice(["200", "200", "400", "404", "500", "20", "GET 200"])
    pairs = [
        f"client={ip}",
        f"path=/{url}",
        f"code={code}",
        f"took={latency}",
        "code=",
        "xpath=/x",
    ]
    line = make_log_line(
        ip,
        rng.choice([*["10/Mar/2024"] * 6, "29/Feb/2024", "29/Feb/2023", "01/JAN/2024"]),
        time,
        rng.choice(["+0000", "+0530", "-0430", "+1500"]),
        rng.choice(["/", "/", "/", "https://host/", ""]) + url,
        f"{code} {rng.choice(['512', '-'])} {latency}".rstrip(),
    )
    malformed_lines = [
        None,
        " \t",
        line[: rng.randrange(len(line))],
        line[: rng.randrange(len(line))] + line,
        " ".join([f"time=2024-03-10T{time}", *rng.sample(pairs, 5)]),
    ]
    return line if rng.random() < 0.75 else rng.choice(malformed_lines)


def _with_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=100) + rows[:1] * 300
    return rng.sample(all_rows, len(all_rows))


def _write(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return folder
