"""Column names and the fixed feature layout shared by every job."""

from __future__ import annotations

# Seven numeric customer attributes, in the order the models expect them.
NUMERIC_FEATURES: tuple[str, ...] = (
    "monthly_revenue",
    "days_since_signup",
    "last_login_days_ago",
    "logins_last30days",
    "active_features_used",
    "tickets_opened",
    "NPS_score",
)

DATE_FEATURE = "signup_date"

# (column, level) pairs that become 1/0 indicator features, in layout order.
INDICATOR_LEVELS: tuple[tuple[str, str], ...] = (
    ("plan_type", "Enterprise"),
    ("plan_type", "Free"),
    ("plan_type", "Pro"),
    ("payment_status", "Late"),
    ("payment_status", "On-time"),
)

CATEGORICAL_COLUMNS: tuple[str, ...] = ("plan_type", "payment_status")

# Columns a file must carry before any scoring starts.
REQUIRED_COLUMNS: tuple[str, ...] = CATEGORICAL_COLUMNS


def indicator_name(column: str, level: str) -> str:
    """Feature name of an indicator as a model stores it, e.g. payment_status_On-time."""
    return f"{column}_{level}"


def safe_name(feature: str) -> str:
    """Column name usable without quoting in SQL (the hyphen becomes an underscore)."""
    return feature.replace("-", "_")


# The 13 model features, named as the saved tree tables name them.
MODEL_FEATURES: tuple[str, ...] = (
    NUMERIC_FEATURES
    + (DATE_FEATURE,)
    + tuple(indicator_name(c, lvl) for c, lvl in INDICATOR_LEVELS)
)

# Customer columns of an uploaded or stored customer table, in table order.
CUSTOMER_COLUMNS: tuple[str, ...] = (
    ("customer_id",) + NUMERIC_FEATURES + CATEGORICAL_COLUMNS + (DATE_FEATURE,)
)

# Columns appended by a scoring run, in output order.
SCORE_COLUMNS: tuple[str, ...] = (
    "churn_prediction_xgb",
    "churn_probability_xgb",
    "churn_prediction_rf",
    "churn_probability_rf",
)

# Levels the saved models were fitted on; anything else encodes as all zeros.
KNOWN_LEVELS: dict[str, tuple[str, ...]] = {
    "plan_type": ("Basic", "Enterprise", "Free", "Pro"),
    "payment_status": ("Failed", "Late", "On-time"),
}

# Risk tiers, lowest first.
TIERS: tuple[str, ...] = ("Low", "Medium", "High")

# Tier cuts on the boosted churn probability, as documented for the product.
DOCUMENTED_CUTS = (0.4, 0.7)
# Tier cuts as the dashboard code applies them (to the 0/1 class).
CODED_CUTS = (0.3, 0.7)
