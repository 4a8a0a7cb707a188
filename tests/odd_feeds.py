"""Generators for small feeds of edge-case rows. All names, ids and malformed payloads are synthetic.

Values are sampled from short lists so that duplicates, conflicts, nulls and boundary dates often occur together.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerhouse.sources.feeds import (
    ACCOUNTS,
    BRONZE_FEEDS,
    CUSTOMER_CORRECTIONS,
    CUSTOMERS,
    LANDING_LINES,
    LINKS,
    MESSAGES,
    TRANSACTIONS,
    Feed,
)

SNAPSHOT_DATES = [
    date.fromisoformat(day)
    for day in (
        "2023-12-20 2024-01-31 2024-02-01 2024-02-29 2024-05-31 2024-06-14 2024-07-01 2024-09-06 2024-10-04 "
        "2024-11-01 2024-11-29 2024-12-13 2024-12-27 2024-12-30 2024-12-31 2025-01-01"
    ).split()
]
CUSTOMER_IDS = [
    *(f"C{n}" for n in range(24)),
    "c1",
    " C1",
    "",
    "X",
    "\U0001f600",
    "\uffee",
    None,
]
ACCOUNT_IDS = [*(f"A{n}" for n in range(30)), "a1", "A1 ", "", "X", None]

# The first two pairs differ, but have the same row hash.
NUMBERS_AND_NAMES = [
    ("01-Ann", "Lee"),
    ("01", "Ann-Lee"),
    ("02", " ann  LEE "),
    ("03", "Ann Lee"),
    ("", "Zoë"),
    (None, "Zoe\u0308"),
    ("04", ""),
    ("05", None),
]
AMOUNTS = [None, 0.0, -0.0, -12.5, 1.005, 2.675, 0.004, 1e7, 250.0]
NON_FINITE_AMOUNTS = [float("nan"), float("inf"), float("-inf")]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "[1]",
        '{"a":1}',
        '"{}"',
        '""',
        '" \\t x\\n"',
        '"\\u00a0x"',
        '"D\\u0065bit"',
    ),
    *("1.50", "1e2", "-0", '" 1.005 "', "-1.005", '"1,5"', '"NaN"'),
    *("12345678901234567.99", "1234567890123456.785", "3325e-3"),
    *('"2024-02-30"', '"2024-1-5"', '"2024-12-01 "', '"2024"', '"2024-02-29"'),
]
MALFORMED_PAYLOADS = [
    *(None, "", "{}", "[]", "{ }", "   ", "null", "END"),
    *('{"tran_id":"T1"', '{"tran_id":"T1"} x', "{'a':1}"),
]


def generate_edge_case_feeds(seed: int = 7) -> dict[Feed, list[tuple]]:
    """Generate rows for every source table, keyed by feed."""
    rng = random.Random(seed)
    rows = {
        CUSTOMERS: _generate_customers(rng),
        ACCOUNTS: _generate_accounts(rng),
        LINKS: _generate_links(rng),
        TRANSACTIONS: _generate_transactions(rng),
    }
    for feed_rows in rows.values():
        feed_rows += rng.choices(feed_rows, k=len(feed_rows) // 10)
        rng.shuffle(feed_rows)
    lines = {
        MESSAGES: _generate_messages(rng, rows[TRANSACTIONS]),
        LANDING_LINES: _generate_landing_lines(rng, rows),
    }
    # Add an account with no transactions, and orphan foreign keys missing from the master feeds.
    year_end = date(2024, 12, 31)
    rows[ACCOUNTS].append(
        (
            "idle",
            year_end,
            date(2020, 1, 1),
            "9-9",
            "Savings",
            "Basic",
            "Y",
            "Y",
            "Single",
        )
    )
    rows[LINKS] += [(year_end, "idle", "nobody"), (None, "nowhere", "C3")]
    rows[TRANSACTIONS].append((year_end, "stray", "nowhere", "Debit", 1.0, year_end))
    return rows | lines | {CUSTOMER_CORRECTIONS: _generate_corrections(rng)}


def write_feeds(
    base_dir: Path, feeds: Mapping[Feed, Sequence[tuple]], part: int = 0
) -> str:
    """Write each feed's rows as a Parquet part file in its table, and return the base directory."""
    for feed, rows in feeds.items():
        table = pa.Table.from_pylist(
            [dict(zip(feed.columns, row)) for row in rows], to_arrow_schema(feed.schema)
        )
        location = Path(feed.location(str(base_dir)))
        location.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, location / f"part-{part}.parquet")
    return str(base_dir)


def _generate_delivery_dates(rng: random.Random, skipped: int) -> list[date | None]:
    """Generate delivery dates for one key: most snapshot dates, with occasional duplicates and nulls."""
    dates = [day for i, day in enumerate(SNAPSHOT_DATES) if i != skipped]
    repeat_counts = [0, 1, 1, 1, 1, 1, 1, 2]
    return [
        day
        for day in [*dates, None]
        for _ in range(rng.choice(repeat_counts))
        if day or rng.random() < 0.3
    ]


def _generate_customers(rng: random.Random) -> list[tuple]:
    rows = []
    for cust_id in CUSTOMER_IDS:
        number = f"N{cust_id}"
        name = f"Name {cust_id}"
        join_date = date(2020, 1, rng.randint(1, 3))
        for day in _generate_delivery_dates(rng, skipped=3):
            if rng.random() < 0.25:
                options = NUMBERS_AND_NAMES + [(f"N{cust_id}", f"Name {cust_id}")] * 6
                number, name = rng.choice(
                    options[:2] if cust_id in ("C0", "C1") else options
                )
            if day != date(2025, 1, 1) or rng.random() < 0.3:
                rows.append(
                    (
                        cust_id,
                        number,
                        name,
                        day,
                        None if rng.random() < 0.05 else join_date,
                    )
                )
    return [*rows, ("C2", "02", "Early", date(1582, 10, 10), date.min)]


def _generate_corrections(rng: random.Random) -> list[tuple]:
    """Generate two resends covering the first snapshot, two adjacent ones, the last two, a new date and null dates."""
    date_map = {SNAPSHOT_DATES[i]: SNAPSHOT_DATES[i] for i in (0, 5, 6, -2, -1)}
    date_map |= {SNAPSHOT_DATES[8]: date(2024, 10, 20), None: None}
    return [
        (*row[:3], date_map[row[3]], row[4], resend)
        for resend in (2, 1)
        for row in _generate_customers(rng)
        if row[3] in date_map
    ]


def _generate_accounts(rng: random.Random) -> list[tuple]:
    choices = [
        [date(1900, 1, 1), date(2024, 10, 2), date(2024, 10, 3), None],
        ["1-1", "1-2", "", None],
        ["Savings", "Loan", "loan", None],
        ["Basic", "Gold", "Plus", "", None],
        ["Y"] * 12 + ["N", "y", "Y ", "", None],
        ["Y"] * 12 + ["N", " n", "Ý", None],
        ["Single"] * 6 + ["Joint", "Corporate", "corporate", None],
    ]
    rows = []
    for acct_id in ACCOUNT_IDS:
        values = [rng.choice(options) for options in choices]
        for day in _generate_delivery_dates(rng, skipped=4):
            values = [
                rng.choice(options) if rng.random() < 0.08 else old
                for old, options in zip(values, choices)
            ]
            if day != date(2025, 1, 1) or rng.random() < 0.3:
                rows.append((acct_id, day, *values))
    return rows


def _generate_links(rng: random.Random) -> list[tuple]:
    pairs = [(rng.choice(ACCOUNT_IDS), rng.choice(CUSTOMER_IDS)) for _ in range(55)] + [
        (None, None),
        ("X", "X"),
    ]
    rows = [
        (day, *pair)
        for pair in pairs
        for day in _generate_delivery_dates(rng, skipped=0)
    ]
    return [row for row in rows if row[0] != date(2025, 1, 1) or rng.random() < 0.3]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for tran_id in [
        *(f"T{n}" for n in range(700)),
        "t1",
        "",
        *[None] * 15,
        *["T0"] * 30,
    ]:
        posted_date = date(2025, 1, 3) - timedelta(
            days=rng.choice([rng.randrange(380), rng.randrange(70)])
        )
        values = [
            rng.choice(ACCOUNT_IDS + ["A0"] * 15),
            rng.choice(["Debit", "Credit"]),
            rng.randrange(9999) / 100,
        ]
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            if rng.random() < 0.3:
                edge_cases = [
                    ACCOUNT_IDS,
                    ["Debit", "Fee", "debit", "Credit ", "", None],
                    AMOUNTS * 3 + NON_FINITE_AMOUNTS,
                ]
                position = rng.randrange(3)
                values[position] = rng.choice(edge_cases[position])
            delivery_date = (
                None
                if rng.random() < 0.04
                else posted_date + timedelta(days=rng.choice([-2, 0, 0, 0, 1, 4, 40]))
            )
            tran_date = rng.choice(
                [posted_date] * 30
                + [None, date(1900, 1, 1), posted_date - timedelta(days=31)]
            )
            rows.append((delivery_date, tran_id, *values, tran_date))
    boundary_rows = [
        (day, f"T{day}", "A0", "Debit", 9e9, day)
        for day in (date.min, date(2024, 12, 5), date.max)
    ]
    return rows + boundary_rows


def _generate_payload(
    rng: random.Random, columns: Sequence[str], row: tuple
) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = [
        (column, json.dumps(value, default=str)) for column, value in zip(columns, row)
    ]
    position = rng.randrange(len(fields))
    edge_case = rng.choice(EDGE_CASE_JSON_VALUES)
    key = fields[position][0]
    fields[position : position + 1] = rng.choice(
        [[fields[position]]] * 6
        + [[(key, edge_case)]] * 4
        + [[], [(key.upper(), edge_case)], [fields[position], (key, edge_case)]]
        + [[("memo", f'{{"{key}":{edge_case}}}'), fields[position]]]
    )
    return (
        rng.choice(["{", " { "])
        + ",".join(f'"{name}" :{value}' for name, value in fields)
        + "}"
    )


def _generate_messages(
    rng: random.Random, transactions: Sequence[tuple]
) -> list[tuple]:
    lines = []
    dated_rows = [
        row for row in transactions if row[0] not in (None, date.min, date.max)
    ]
    for line_no, row in enumerate(rng.choices(dated_rows, k=600), start=1):
        day = row[0] + timedelta(days=rng.choice([-4, -3, 0, 0, 0, 3, 4, 7, 8]))
        landed_at = datetime(day.year, day.month, day.day, rng.choice([0, 23]))
        lines.append(
            (
                f"events/{day}-{line_no % 2}.json",
                line_no,
                landed_at,
                _generate_payload(rng, TRANSACTIONS.columns, row),
            )
        )
    return lines


def _generate_landing_lines(
    rng: random.Random, rows: Mapping[Feed, Sequence[tuple]]
) -> list[tuple]:
    lines = []
    for line_no in range(1, 400):
        feed = rng.choice(BRONZE_FEEDS)
        day = rng.randint(2, 5)
        feed_name = rng.choice([feed.name] * 20 + ["Accounts", "other"])
        payload = _generate_payload(rng, feed.columns, rng.choice(rows[feed]))
        lines.append(
            (
                f"{feed_name}/2025-01-0{day}.json",
                line_no,
                datetime(2025, 1, day),
                feed_name,
                payload,
            )
        )
    return lines
