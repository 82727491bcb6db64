"""Business codes used by the lender's source systems."""

from datetime import date

# Application and order state: lower values are pending or rejected, higher values are post-approval stages.
APPROVED_STATE = 350

# Inclusive range of user IDs reserved for test accounts.
TEST_ACCOUNTS = (3_000_000, 5_000_000)

# Application products, channels and types.
WHITE_COLLAR_PRODUCT = 4010
VEHICLE_PRODUCTS = (4040, 4041, 4043, 4046, 4047)
OFFLINE_CHANNEL = 300
REPORTED_BUSINESS = 40
BASE_CREDIT_TYPES = (10, 20)
LOAN_CREDIT_TYPES = (10, 20, 130)
NON_CREDIT_TYPE = 30

# The follow-up vehicle product is reclassified as the initial one if applied for soon after the base credit grant.
FOLLOW_UP_PRODUCT = 4043
INITIAL_PRODUCT = 4041
FOLLOW_UP_GAP_DAYS = 14

# Loan orders.
TRACKED_PRODUCT_LINE = 202013
TRACKED_PRODUCT_SINCE = date(2017, 12, 9)
SPECIAL_ORDER_TYPE = 250

# Sentinel manager ID for customers without an account manager.
UNASSIGNED_MANAGER = 0

# Customer segments and their user types.
USER_TYPES_BY_SEGMENT = {
    "student": (0, 1, 3),
    "vocational": (240,),
    "worker": (220, 230),
    "cash_advance": (200,),
}

# Days past due (DPD). Tiers are cumulative: a loan in tier 30 also counts toward tiers 7 and 1.
OVERDUE_TIERS = (1, 7, 30)
DEFAULT_DPD = 30
LOSS_DPD = 180
ALL_TIERS = (*OVERDUE_TIERS, LOSS_DPD)

# Minimum days between the due date and the cutoff for a customer to count as matured for each tier.
MATURITY_DAYS = {1: 1, 7: 8, 30: 31}

# Risk engine scene ID for the check on applications at other lenders, and the feature names in its payloads.
MULTI_LENDER_SCENE = 231050
HITS_3M = "id_num_fraud_apply_count_3mon"
HITS_12M = "id_num_fraud_apply_count_12mon"
BUREAU_SCORE = "bureau_score"
SCORECARD_FEATURES = (HITS_3M, HITS_12M, BUREAU_SCORE, "monthly_income", "phone_months")

# Lower bounds of the multi-lender hit bands: 0, 1-3, 4-6, 7-9 and 10+.
HIT_BANDS = (0, 1, 4, 7, 10)
