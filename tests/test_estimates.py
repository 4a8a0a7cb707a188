"""Tests that approximate aggregates stay within their stated error bounds."""

import pytest

from ledgerhouse.expected_sql import expand_subqueries
from ledgerhouse.reports import estimates
from tests.comparison import run_sql


@pytest.fixture(params=["large", "odd"])
def data_dir(request, tables, odd_dir):
    return odd_dir if request.param == "odd" else str(tables / "sf0.1")


def query_exact_results(query, data_dir):
    """Run the query and return its rows keyed by their first two columns."""
    return {
        row[:2]: row[2:]
        for row in run_sql(expand_subqueries(query), data_dir).fetchall()
    }


def test_approx_transacting_accounts_within_tolerance(spark, data_dir):
    exact = query_exact_results(
        """SELECT kind, date_trunc(kind, tran_date)::DATE, count(*), count(DISTINCT acct_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM raw_transactions)
        WHERE acct_id IS NOT NULL AND tran_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_transacting_accounts(spark, data_dir).collect()
    }
    assert estimated == {
        period: (row_count, pytest.approx(account_count, rel=0.05, abs=2))
        for period, (row_count, account_count) in exact.items()
    }


def test_approx_amount_quantiles_within_tolerance(spark, data_dir):
    exact = query_exact_results(
        """SELECT date_trunc('month', tran_date)::DATE, tran_type, list(amount ORDER BY amount) FROM raw_transactions
        WHERE tran_date IS NOT NULL AND isfinite(amount) AND tran_type IN ('Debit', 'Credit') GROUP BY ALL""",
        data_dir,
    )
    estimated = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.amount_count for row in estimated} == {
        group: len(amounts) for group, (amounts,) in exact.items()
    }
    for row in estimated:
        (amounts,) = exact[row[:2]]
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )


def test_approx_heavy_accounts_within_tolerance(spark, data_dir):
    exact = query_exact_results(
        """SELECT month, acct_id, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT date_trunc('month', tran_date)::DATE AS month, acct_id FROM raw_transactions)
        WHERE month IS NOT NULL AND acct_id IS NOT NULL GROUP BY month, acct_id""",
        data_dir,
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_accounts(spark, data_dir).collect()
    }
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.002 * total
    } <= estimated.keys()
    for key, counts in estimated.items():
        row_count, total = exact[key]
        assert row_count >= 0.001 * total
        assert counts == (pytest.approx(row_count, abs=0.001 * total), total)


def test_approx_column_profile_within_tolerance(spark, data_dir):
    exact = query_exact_results(
        """SELECT table_name, column_name, count(cell), count(DISTINCT cell),
               CASE WHEN data_type = 'string' THEN count(*) FILTER (cell = '') END,
               CASE WHEN data_type = 'string' THEN max(length(cell)) END
        FROM ${bronze_cells} NATURAL JOIN ${declared_columns} GROUP BY table_name, column_name, data_type""",
        data_dir,
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_column_profile(spark, data_dir).collect()
    }
    assert estimated == {
        column: (
            non_null_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
            *string_stats,
        )
        for column, (non_null_count, distinct_count, *string_stats) in exact.items()
    }
