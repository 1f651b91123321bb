"""Declared schemas, domains and the chart of accounts of the lending data model.

Every stored table has a fixed, declared schema.  Readers apply these schemas
explicitly instead of inferring types, so a column that drifts is caught at the
boundary rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(6, 4)

# Core loan book, one row per loan.
LOAN_TRANSACTIONS = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("disbursement_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("accounting_date", T.DateType()),
    T.StructField("disbursement_amount", MONEY),
    T.StructField("interest_rate", RATE),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("charge_off_date", T.DateType()),
    T.StructField("charge_off_amount", MONEY),
])

# One row per (loan, installment).
REPAYMENT_SCHEDULE = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("loan_overdue_flag", T.BooleanType()),
    T.StructField("installment_overdue_flag", T.BooleanType()),
    T.StructField("installment_settled_flag", T.BooleanType()),
    T.StructField("due_principal", MONEY),
    T.StructField("paid_principal", MONEY),
    T.StructField("due_interest", MONEY),
    T.StructField("paid_interest", MONEY),
    T.StructField("overdue_days", T.IntegerType()),
    T.StructField("overdue_interest_due", MONEY),
    T.StructField("overdue_interest_paid", MONEY),
])

# Payment feed, one row per delivered payment attempt.  ``ingested_at`` is the
# arrival time of the delivery; it is not part of the declared table.
REPAYMENT_TRANSACTIONS = T.StructType([
    T.StructField("repayment_transaction_id", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("accounting_date", T.DateType()),
    T.StructField("repayment_total_amount", MONEY),
    T.StructField("repayment_principal", MONEY),
    T.StructField("repayment_interest", MONEY),
    T.StructField("repayment_overdue_interest", MONEY),
    T.StructField("payment_status", T.StringType()),
])
REPAYMENT_FEED = T.StructType(
    REPAYMENT_TRANSACTIONS.fields + [T.StructField("ingested_at", T.TimestampType())]
)

# Double-entry journal, one row per leg.
ACCOUNTING_ENTRIES = T.StructType([
    T.StructField("entry_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("accounting_date", T.DateType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("debit_amount", MONEY),
    T.StructField("credit_amount", MONEY),
    T.StructField("signed_amount", MONEY),
])

# Loan sales, one row per sale.
LOAN_TRANSFERS = T.StructType([
    T.StructField("transfer_id", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("transfer_date", T.DateType()),
    T.StructField("transfer_type", T.StringType()),
    T.StructField("face_value", MONEY),
    T.StructField("transfer_price", MONEY),
    T.StructField("discount_rate", RATE),
    T.StructField("counterparty", T.StringType()),
])

# Agreed sale terms per loan (input to sale pricing).
TRANSFER_TERMS = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("discount_rate", RATE),
    T.StructField("lag_days", T.IntegerType()),
    T.StructField("counterparty", T.StringType()),
])

CHART_OF_ACCOUNTS = T.StructType([
    T.StructField("account_code", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("normal_balance", T.StringType()),
])

# The eleven loan fields of a landed record, in landing order.
LOAN_FIELDS = [
    "loan_id", "disbursement_id", "customer_id", "source_system",
    "transaction_date", "accounting_date", "disbursement_amount",
    "interest_rate", "term_months", "loan_status", "region",
]

# Untrusted landed batches: every loan field is kept as a string so that a bad
# value survives to be reported.
INCOMING_LOANS = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("row_index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LOAN_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

CORE_TABLES = {
    "loan_transactions": LOAN_TRANSACTIONS,
    "repayment_schedule": REPAYMENT_SCHEDULE,
    "repayment_transactions": REPAYMENT_TRANSACTIONS,
    "accounting_entries": ACCOUNTING_ENTRIES,
    "loan_transfers": LOAN_TRANSFERS,
}

# Stored-table schemas used by readers (the feed keeps its arrival time).
STORED_TABLES = {
    **CORE_TABLES,
    "repayment_transactions": REPAYMENT_FEED,
    "transfer_terms": TRANSFER_TERMS,
    "chart_of_accounts": CHART_OF_ACCOUNTS,
    "incoming_loans": INCOMING_LOANS,
}

# Natural key of each core table, as the parts of a text row key.
ROW_KEYS = {
    "loan_transactions": ["loan_id"],
    "repayment_schedule": ["loan_id", "installment_no"],
    "repayment_transactions": ["repayment_transaction_id"],
    "accounting_entries": ["entry_id"],
    "loan_transfers": ["transfer_id"],
}

# Columns the declared schema allows to be null.
NULLABLE = {
    "loan_transactions": {"region", "charge_off_date", "charge_off_amount"},
}

# Declared VARCHAR lengths of the string columns of the core tables.
STRING_LENGTHS = {
    "loan_transactions": {
        "loan_id": 20, "disbursement_id": 30, "customer_id": 20,
        "source_system": 30, "loan_status": 20, "region": 5,
    },
    "repayment_schedule": {"loan_id": 20},
    "repayment_transactions": {
        "repayment_transaction_id": 40, "loan_id": 20, "payment_status": 20,
    },
    "accounting_entries": {
        "entry_id": 60, "transaction_id": 50, "loan_id": 20,
        "transaction_type": 30, "account_code": 10, "account_name": 60,
    },
    "loan_transfers": {
        "transfer_id": 20, "loan_id": 20, "transfer_type": 10, "counterparty": 60,
    },
}

# Declared enumerations (compared exactly).
SOURCE_SYSTEMS = ["internal_core", "partner_platform"]
LOAN_STATUSES = ["active", "closed", "defaulted", "written_off"]
PAYMENT_STATUSES = ["successful", "failed", "reversed"]
TRANSACTION_TYPES = [
    "disbursement", "interest_accrual", "overdue_interest_accrual",
    "repayment", "charge_off", "loan_transfer",
]
TRANSFER_TYPES = ["NPL", "ABS"]

DOMAINS = {
    "loan_transactions": {"source_system": SOURCE_SYSTEMS, "loan_status": LOAN_STATUSES},
    "repayment_transactions": {"payment_status": PAYMENT_STATUSES},
    "accounting_entries": {"transaction_type": TRANSACTION_TYPES},
    "loan_transfers": {"transfer_type": TRANSFER_TYPES},
}

# Chart of accounts: code, name, type, normal balance.  Account 1311 exists but
# no posting rule uses it.
ACCOUNTS = [
    ("1002", "Cash and Bank Deposits", "asset", "debit"),
    ("1301", "Loans Receivable", "asset", "debit"),
    ("1311", "Allowance for Credit Losses", "contra_asset", "credit"),
    ("1320", "Interest Receivable", "asset", "debit"),
    ("1321", "Overdue Interest Receivable", "asset", "debit"),
    ("4610", "Interest Income", "income", "credit"),
    ("4611", "Overdue Interest Income", "income", "credit"),
    ("6013", "Gain on Loan Transfer", "income", "credit"),
    ("7111", "Bad Debt Expense - Charge-off", "expense", "debit"),
    ("7120", "Loss on Loan Transfer", "expense", "debit"),
]
