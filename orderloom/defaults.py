"""Default business settings shared across jobs. Each job accepts overrides as arguments."""

from datetime import date

# An order is high-value when its total is strictly above this amount.
HIGH_VALUE_THRESHOLD = 1000

# Reports flag orders that contain this product.
FLAGGED_PRODUCT = "P003"

# The reporting period. Models train on data before the last quarter and predict that quarter.
HISTORY_START = date(2023, 1, 1)
LAST_QUARTER_START = date(2024, 10, 1)
YEAR_END = date(2024, 12, 31)
