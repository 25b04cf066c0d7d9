"""Business rules of the lending programme that are reflected in the loan data."""

# Loans covered 2.5 months of payroll, with annual pay capped at $100,000 per job.
PAYROLL_MONTHS = 2.5
CAP_PER_JOB = 100_000 * PAYROLL_MONTHS / 12

# SQL predicate on ``amount`` and ``jobs_reported``: the amount per job is at or just below the cap.
IS_AT_CAP = f"try_divide(amount, jobs_reported) BETWEEN {0.98 * CAP_PER_JOB:.0f} AND {CAP_PER_JOB + 1:.0f}"

# NAICS prefix for agriculture, forestry and fishing.
FARM_PREFIX = "11"
