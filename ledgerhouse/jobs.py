"""Registry of built-in jobs by name. Each takes a SparkSession and the feed directory, and returns a DataFrame."""

from ledgerhouse.learning.affinity import product_affinity_rules
from ledgerhouse.learning.lapse import account_lapse_risk, account_lapse_scoring_run
from ledgerhouse.learning.matching import branch_customer_match, customer_fuzzy_match
from ledgerhouse.learning.segments import customer_segments
from ledgerhouse.learning.spending import account_debit_forecast, unusual_transactions
from ledgerhouse.plans.daily_ingestion import daily_ingestion_run
from ledgerhouse.plans.erasure import customer_erasure_run
from ledgerhouse.plans.history_loads import (
    bridge_cust_acct_daily_load,
    bridge_cust_acct_initial_load,
    bridge_cust_acct_replay,
    dim_accounts_daily_load,
    dim_accounts_initial_load,
    dim_accounts_replay,
    dim_customers_collapse,
    dim_customers_corrected_snapshot,
    dim_customers_daily_load,
    dim_customers_initial_load,
    dim_customers_late_snapshot_repair,
    dim_customers_replay,
    dim_customers_same_day_resend,
    fact_transactions_daily_load,
    fact_transactions_delta_load,
    fact_transactions_initial_load,
)
from ledgerhouse.plans.mart import (
    cust_agg_corrected,
    cust_agg_joint_split,
    cust_agg_transactions,
)
from ledgerhouse.plans.monthly import (
    monthly_accounts,
    monthly_accounts_backfill,
    monthly_cust_acct,
    monthly_cust_acct_restatement,
    monthly_customers,
    monthly_transactions,
    monthly_transactions_restatement,
)
from ledgerhouse.plans.monthly_close import monthly_close_run
from ledgerhouse.plans.staging import (
    stg_transactions,
    stg_transactions_rejects,
    stg_transactions_upsert,
    transactions_union,
    typed_transactions_append,
)
from ledgerhouse.quality.columns import (
    dq_accepted_values,
    dq_not_null,
    dq_orphans,
    dq_unique,
)
from ledgerhouse.quality.consistency import (
    dq_account_holders,
    dq_late_deliveries,
    dq_misdated_postings,
)
from ledgerhouse.quality.histories import (
    dq_feed_completeness,
    dq_hidden_changes,
    dq_history_invariants,
    dq_month_end_gaps,
)
from ledgerhouse.quality.keys import dq_warehouse_keys
from ledgerhouse.quality.reconciliation import (
    json_parquet_reconciliation,
    mart_reconciliation,
)
from ledgerhouse.quality.schemas import dq_schema
from ledgerhouse.reports.accounts import (
    account_change_log,
    account_month_movements,
    daily_active_accounts,
    dormant_accounts,
)
from ledgerhouse.reports.customers import (
    customer_account_timeline,
    customer_debit_trend,
    top_customers_by_month,
)
from ledgerhouse.reports.estimates import (
    approx_amount_quantiles,
    approx_column_profile,
    approx_heavy_accounts,
    approx_transacting_accounts,
)
from ledgerhouse.reports.networks import (
    corporate_link_distance,
    customer_households,
    customer_identity_groups,
)
from ledgerhouse.reports.stored import mart_reports_run
from ledgerhouse.reports.transactions import (
    account_running_balance,
    audit_sample,
    monthly_totals_as_reported,
    product_month_rollup,
    transactions_point_in_time,
)
from ledgerhouse.sources.catalog import register_bronze_tables
from ledgerhouse.streaming.history import stream_dim_customers
from ledgerhouse.streaming.messages import (
    stream_daily_totals,
    stream_feed_match,
    stream_stg_transactions,
)
from ledgerhouse.streaming.transactions import (
    stream_current_transactions,
    stream_cust_agg,
    stream_monthly_transactions,
)

_JOBS = (
    # Sources
    register_bronze_tables,
    # Loads
    monthly_close_run,
    daily_ingestion_run,
    customer_erasure_run,
    stg_transactions,
    typed_transactions_append,
    dim_customers_initial_load,
    dim_accounts_initial_load,
    bridge_cust_acct_initial_load,
    fact_transactions_initial_load,
    dim_customers_daily_load,
    dim_accounts_daily_load,
    bridge_cust_acct_daily_load,
    fact_transactions_daily_load,
    monthly_customers,
    monthly_accounts,
    monthly_cust_acct,
    monthly_transactions,
    cust_agg_transactions,
    monthly_transactions_restatement,
    monthly_cust_acct_restatement,
    monthly_accounts_backfill,
    cust_agg_corrected,
    cust_agg_joint_split,
    dim_customers_replay,
    dim_accounts_replay,
    bridge_cust_acct_replay,
    dim_customers_same_day_resend,
    dim_customers_late_snapshot_repair,
    dim_customers_corrected_snapshot,
    fact_transactions_delta_load,
    dim_customers_collapse,
    stg_transactions_upsert,
    stg_transactions_rejects,
    transactions_union,
    # Data tests and reconciliations
    dq_unique,
    dq_not_null,
    dq_accepted_values,
    dq_schema,
    dq_orphans,
    dq_history_invariants,
    dq_feed_completeness,
    dq_month_end_gaps,
    dq_hidden_changes,
    dq_account_holders,
    dq_misdated_postings,
    dq_late_deliveries,
    dq_warehouse_keys,
    mart_reconciliation,
    json_parquet_reconciliation,
    # Reports
    mart_reports_run,
    transactions_point_in_time,
    customer_account_timeline,
    account_change_log,
    daily_active_accounts,
    account_month_movements,
    monthly_totals_as_reported,
    account_running_balance,
    product_month_rollup,
    top_customers_by_month,
    customer_debit_trend,
    dormant_accounts,
    customer_households,
    corporate_link_distance,
    customer_identity_groups,
    approx_transacting_accounts,
    approx_amount_quantiles,
    approx_heavy_accounts,
    approx_column_profile,
    audit_sample,
    # Streams
    stream_stg_transactions,
    stream_monthly_transactions,
    stream_dim_customers,
    stream_current_transactions,
    stream_cust_agg,
    stream_daily_totals,
    stream_feed_match,
    # Models
    customer_segments,
    account_lapse_risk,
    account_lapse_scoring_run,
    account_debit_forecast,
    unusual_transactions,
    product_affinity_rules,
    customer_fuzzy_match,
    branch_customer_match,
)

JOBS = {job.__name__: job for job in _JOBS}
