"""Business rules for claim processing: statuses, SLAs, buckets and thresholds."""

APPROVED = "Approved"
DENIED = "Denied"
PENDING = "Pending"
RESUBMITTED = "Resubmitted"
VALID_STATUSES = (APPROVED, DENIED, PENDING, RESUBMITTED)

# Days a payer has to adjudicate a claim, by claim type. The warehouse report has no separate SLA
# for pharmacy claims.
SLA_DAYS = {"Emergency": 10, "Inpatient": 20, "Outpatient": 30, "Pharmacy": 15}
WAREHOUSE_SLA_DAYS = {"Emergency": 10, "Inpatient": 20}
DEFAULT_SLA_DAYS = 30

# The ICD-10 code format, and placeholders for a malformed code or a missing denial reason.
ICD10_PATTERN = r"[A-Z][0-9]{2}(\.[0-9]+)?"
PLACEHOLDER_CODE = "Z99.999"
NO_DENIAL_REASON = "Not Applicable"

# Exclusive lower bounds in ascending order. A value gets the last label whose bound it exceeds.
RISK_TIERS = {"Low": 0, "Medium": 1_000, "High": 5_000, "Critical": 25_000}
AGE_BUCKETS = {"0-15d": -1, "16-30d": 15, "31-45d": 30, "45d+": 45}
TURNAROUND_BUCKETS = {"≤10d": -1, "11-20d": 10, "21-30d": 20, "31-45d": 30, "45d+": 45}
FILING_DELAYS = {"0-3d": -1, "4-7d": 3, "8-30d": 7, "31-90d": 30, "90d+": 90}
PENDING_PRIORITIES = {"MEDIUM": 15, "HIGH": 30, "CRITICAL": 45}
BREACH_RATE_THRESHOLDS = {"green": -1, "yellow": 15, "red": 30}

# Errors on claims in these risk tiers are critical.
CRITICAL_TIERS = ("High", "Critical")

# An unadjudicated claim is considered stuck once it is older than this many days.
STUCK_AFTER_DAYS = 15

# A claim is underpaid when the payment gap exceeds this percentage of the billed amount.
UNDERPAID_GAP_PCT = 20

# The cumulative percentage of denials covered by the Pareto report.
PARETO_PCT = 80
