"""Tests for every report and data quality check against hand-computed results on a small synthetic bank dataset."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerhouse.jobs import JOBS
from ledgerhouse.sources.feeds import (
    ACCOUNTS,
    CUSTOMERS,
    LANDING_LINES,
    LINKS,
    MESSAGES,
    TRANSACTIONS,
)
from tests.comparison import assert_same_rows
from tests.odd_feeds import write_feeds


def day(month: int, day_of_month: int = 1) -> date:
    return date(2024, month, day_of_month)


def to_decimals(*amounts: float) -> list[Decimal]:
    return [Decimal(f"{amount:.2f}") for amount in amounts]


OCT, NOV, DEC = day(10), day(11), day(12)
FIRST = day(10, 15)
SECOND = day(11, 15)
LAST = day(12, 31)
JOINED = date(2020, 1, 1)
OPENED = day(1)
NEW_YEAR = date(2025, 1, 1)

# Ann and Bob share the account "joint". Bob also holds "firm", which becomes inactive. Cy has the same cust_no as Ann,
# holds the unused account "idle" and drops out of the customer feed in December. Dee is redelivered on January 1 with
# a new number and name that produce the same row hash as the old ones.
FEEDS = {
    CUSTOMERS: [
        *[
            ("ann", "1", "Ann", record_date, JOINED)
            for record_date in (FIRST, SECOND, LAST)
        ],
        *[
            ("bob", "2", "Bob", record_date, JOINED)
            for record_date in (FIRST, SECOND, LAST)
        ],
        ("cy", "1", None, SECOND, JOINED),
        ("dee", "4", "Dee-Lee", LAST, JOINED),
        ("dee", "4-Dee", "Lee", NEW_YEAR, JOINED),
    ],
    ACCOUNTS: [
        *[
            ("joint", record_date, OPENED, "10", "Savings", "Plus", "Y", "Y", "Single")
            for record_date in (FIRST, SECOND, LAST)
        ],
        *[
            ("firm", record_date, OPENED, "20", "Loan", "Flex", "Y", "Y", "Corporate")
            for record_date in (FIRST, SECOND)
        ],
        ("firm", LAST, OPENED, "20", "Loan", "Flex", "n", "Y", "Corporate"),
        *[("idle", LAST, OPENED, "30", "Savings", "Plus", "Y", "N", "Single")] * 2,
    ],
    LINKS: [
        *[
            (record_date, "joint", holder)
            for record_date in (FIRST, SECOND, LAST)
            for holder in ("ann", "bob")
        ],
        *[(record_date, "firm", "bob") for record_date in (FIRST, SECOND, LAST)],
        (LAST, "idle", "cy"),
    ],
    TRANSACTIONS: [
        (day(10, 20), "t1", "joint", "Debit", 10.0, day(10, 20)),
        (day(11, 20), "t1", "joint", "Debit", 12.0, day(10, 20)),
        (day(11, 21), "t2", "firm", "Debit", 30.0, day(11, 21)),
        (day(12, 2), "t3", "joint", "Credit", 100.0, day(12, 2)),
        (day(12, 3), "t4", "ghost", "Fee", 1.0, day(12, 3)),
        (LAST, "t5", "firm", "Debit", 5.0, LAST),
    ],
    MESSAGES: [
        (
            "m.json",
            line_no,
            datetime(2024, 12, 5),
            json.dumps(dict(zip(TRANSACTIONS.columns[1:], values))),
        )
        for line_no, values in enumerate(
            [
                ("t1", "joint", "Debit", 12.001, "2024-10-20"),
                ("t2", "firm", "Credit", 31, "2024-11-21"),
                ("t9",),
            ],
            1,
        )
    ],
    LANDING_LINES: [
        (
            "l.json",
            1,
            datetime(2025, 1, 2),
            "cust_acct",
            '{"cust_id": 7, "acct_id": null, "memo": ""}',
        )
    ],
}

# Expected rows per job. Text after a colon in the key is a SQL filter applied to the job's result.
EXPECTED = {
    "dq_unique": [
        ("customers.cust_no", SECOND, "1", None, 2, 2),
        ("accounts.acct_id", LAST, "idle", None, 2, 1),
        ("accounts.acct_no", LAST, "30", None, 2, 1),
    ],
    "dq_not_null": [("customers", "cust_name", SECOND, 1, 3)],
    "dq_accepted_values": [
        ("tran_type", "Fee", 1, day(12, 3), day(12, 3), None),
        ("is_actv", "n", 1, LAST, LAST, "N"),
    ],
    "dq_schema": [
        ("cust_acct", "cust_id", "wrong_type", 1, "l.json"),
        ("cust_acct", "record_date", "missing", 1, "l.json"),
        ("cust_acct", "memo", "undeclared", 1, "l.json"),
    ],
    "dq_orphans": [("transactions.acct_id", "ghost", 1, day(12, 3), day(12, 3))],
    "dq_history_invariants": [("idle", 2, 2, 0, 2)],
    "dq_feed_completeness: table_name = 'customers'": [
        ("customers", FIRST, None, 2, 2, 0, 0, False),
        ("customers", SECOND, FIRST, 3, 1, 0, 0, False),
        ("customers", LAST, SECOND, 3, 1, 0, 1, True),
        ("customers", NEW_YEAR, LAST, 1, 0, 0, 2, True),
    ],
    "dq_month_end_gaps: table_name = 'customers' AND month(snp_dt_mth_prtn) > 8": [
        ("customers", day(9), 0, 0, 0, 0),
        ("customers", OCT, 2, 0, 2, 0),
        ("customers", NOV, 3, 0, 3, 0),
        ("customers", DEC, 4, 1, 3, 1),
    ],
    "dq_hidden_changes": [
        ("dim_customers", NEW_YEAR, 1, 1, "dee"),
        ("dim_accounts", LAST, 1, 0, None),
    ],
    "dq_account_holders": [("joint", "Single", 2, "single_but_shared")],
    "dq_misdated_postings": [("firm", "not_active", 1, 5.0, LAST, LAST)],
    "dq_late_deliveries": [
        (OCT, "Debit", 2, 1, 12.0, day(11, 20)),
        (NOV, "Debit", 1, 0, 0.0, day(11, 21)),
        (DEC, "Debit", 1, 0, 0.0, LAST),
        (DEC, "Credit", 1, 0, 0.0, day(12, 2)),
    ],
    "dq_warehouse_keys": [
        ("dim_customers", 9, 0, 0, 0, True),
        ("dim_accounts", 8, 0, 1, 2, False),
        ("bridge_cust_acct", 10, 0, 0, 0, True),
        ("fact_transactions", 6, 0, 0, 0, True),
        ("monthly_customers", 6, 0, 0, 0, True),
        ("monthly_accounts", 5, 0, 0, 0, True),
        ("monthly_cust_acct", 7, 0, 0, 0, True),
        ("monthly_transactions", 4, 0, 0, 0, True),
        ("cust_agg_transactions", 4, 0, 0, 0, True),
    ],
    "mart_reconciliation": [
        (OCT, "reported", 2, 22.0, 44.0),
        (NOV, "reported", 1, 30.0, 30.0),
        (DEC, "reported", 1, 100.0, 200.0),
        (DEC, "other_type", 1, 1.0, 0.0),
        (DEC, "not_active_retail", 1, 5.0, 0.0),
    ],
    "json_parquet_reconciliation": [
        ("t2", "differs", "tran_type,amount", *to_decimals(31), 30.0),
        ("t9", "json_only", None, None, None),
        ("t3", "parquet_only", None, None, 100.0),
        ("t4", "parquet_only", None, None, 1.0),
        ("t5", "parquet_only", None, None, 5.0),
    ],
    "transactions_point_in_time": [
        (*transaction, *account)
        for transaction, account in zip(
            FEEDS[TRANSACTIONS],
            [
                *[(FIRST, "Savings", "Plus", "Y", "Y")] * 2,
                (SECOND, "Loan", "Flex", "Y", "Y"),
                (SECOND, "Savings", "Plus", "Y", "Y"),
                [None] * 5,
                (LAST, "Loan", "Flex", "n", "Y"),
            ],
        )
    ],
    "customer_account_timeline": [
        ("ann", "joint", "Savings", FIRST, LAST),
        ("bob", "joint", "Savings", FIRST, LAST),
        ("bob", "firm", "Loan", FIRST, day(12, 30)),
    ],
    "account_change_log": [("firm", LAST, "is_actv", SECOND, "Y", "n")],
    "daily_active_accounts: as_of_date NOT BETWEEN '2024-10-16' AND '2024-12-29'": [
        *[
            (as_of_date, product, 1, 1, 1)
            for as_of_date in (FIRST, day(12, 30))
            for product in ("Savings", "Loan")
        ],
        (LAST, "Savings", 2, 2, 1),
        (LAST, "Loan", 1, 0, 0),
    ],
    "account_month_movements": [
        *[(OCT, product, "absent", "active", 1) for product in ("Savings", "Loan")],
        *[(NOV, product, "active", "active", 1) for product in ("Savings", "Loan")],
        (DEC, "Savings", "active", "active", 1),
        (DEC, "Savings", "absent", "active", 1),
        (DEC, "Loan", "active", "inactive", 1),
    ],
    "monthly_totals_as_reported": [
        (day(10, 31), OCT, "Debit", 1, 10.0),
        *[(as_of_date, OCT, "Debit", 1, 12.0) for as_of_date in (day(11, 30), LAST)],
        *[(as_of_date, NOV, "Debit", 1, 30.0) for as_of_date in (day(11, 30), LAST)],
        (LAST, DEC, "Debit", 1, 5.0),
        (LAST, DEC, "Credit", 1, 100.0),
    ],
    "account_running_balance": [
        ("joint", day(10, 20), *to_decimals(0, 12, -12)),
        ("joint", day(12, 2), *to_decimals(100, 0, 88)),
        ("firm", day(11, 21), *to_decimals(0, 30, -30)),
        ("firm", LAST, *to_decimals(0, 5, -35)),
    ],
    "product_month_rollup: month(snp_dt_mth_prtn) = 12 OR rollup_level = 0": [
        (0, None, None, None, 2, 3, 47.0, 1, 100.0),
        (1, DEC, None, None, 2, 1, 5.0, 1, 100.0),
        (2, DEC, "Savings", None, 1, 0, 0.0, 1, 100.0),
        (3, DEC, "Savings", "Plus", 1, 0, 0.0, 1, 100.0),
        (2, DEC, "Loan", None, 1, 1, 5.0, 0, 0.0),
        (3, DEC, "Loan", "Flex", 1, 1, 5.0, 0, 0.0),
    ],
    "top_customers_by_month": [
        (OCT, 1, "ann", "Ann", 2, 22.0, 0.5),
        (OCT, 2, "bob", "Bob", 2, 22.0, 0.5),
        (NOV, 1, "bob", "Bob", 1, 30.0, 1.0),
    ],
    "customer_debit_trend": [
        (OCT, "ann", 22.0, None, 22.0, 22.0),
        (NOV, "ann", 0.0, 22.0, 11.0, 22.0),
        (DEC, "ann", 0.0, 0.0, 22 / 3, 22.0),
        (OCT, "bob", 22.0, None, 22.0, 22.0),
        (NOV, "bob", 30.0, 22.0, 26.0, 52.0),
        (DEC, "bob", 0.0, 30.0, 52 / 3, 52.0),
    ],
    "dormant_accounts": [("idle", "Savings", None, 365)],
    "audit_sample": [
        (OCT, "Debit", "t1", "joint", 12.0, day(10, 20), 1, 1.0),
        (NOV, "Debit", "t2", "firm", 30.0, day(11, 21), 1, 1.0),
        (DEC, "Credit", "t3", "joint", 100.0, day(12, 2), 1, 1.0),
        (DEC, "Debit", "t5", "firm", 5.0, LAST, 1, 1.0),
    ],
    "customer_households": [
        ("ann", "ann", 2, 2),
        ("bob", "ann", 2, 2),
        ("cy", "cy", 1, 1),
    ],
    "corporate_link_distance": [
        ("ann", 1, "bob"),
        ("bob", 0, "bob"),
        ("cy", None, None),
    ],
    "customer_identity_groups": [
        ("ann", "ann", 2),
        ("bob", "bob", 1),
        ("cy", "ann", 2),
        ("dee", "dee", 1),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    data_dir = write_feeds(tmp_path_factory.mktemp("bank"), FEEDS)

    def run_case(case: str) -> list:
        job_name, _, condition = case.partition(": ")
        return JOBS[job_name](spark, data_dir).filter(condition or "true").collect()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, case) for case in selected_cases}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_job_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])
