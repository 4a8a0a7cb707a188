SELECT * FROM ${transaction_totals}
