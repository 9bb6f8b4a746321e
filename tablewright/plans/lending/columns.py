"""Loan column groups and the level order of ordinal columns."""

EMPLOYMENT_LEVELS = (
    "< 1 year",
    "1 year",
    *[f"{years} years" for years in range(2, 10)],
    "10+ years",
)
# The term values have a leading space in the source export.
ORDERED_LEVELS = {
    "term": (" 36 months", " 60 months"),
    "emp_length": EMPLOYMENT_LEVELS,
    "verification_status": ("Not Verified", "Source Verified", "Verified"),
}

# Date formats for accepted loans (month) and rejected applications (day).
MONTH_PATTERN = "MMM-yyyy"
DAY_PATTERN = "yyyy-MM-dd"

BORROWER_NUMERIC_COLUMNS = ("loan_amnt", "annual_inc", "dti", "fico_range_high")

# The borrower's credit accounts and limits at application time.
CREDIT_FILE_COLUMNS = (
    "inq_last_6mths",
    "open_acc",
    "total_acc",
    "num_sats",
    "mort_acc",
    "acc_open_past_24mths",
    "revol_util",
    "tot_cur_bal",
    "avg_cur_bal",
    "total_rev_hi_lim",
    "total_bc_limit",
    "bc_open_to_buy",
)

# Only known after a loan is accepted, so using them would cause target leakage.
POST_DECISION_COLUMNS = (
    "installment",
    "funded_amnt",
    "funded_amnt_inv",
    "out_prncp",
    "total_pymnt",
    "recoveries",
    "last_pymnt_d",
    "last_fico_range_low",
    "last_fico_range_high",
)
