"""Default snapshot dates used by the built-in queries."""

from datetime import date

# The snapshot's as-of date and the first date it covers.
AS_OF = date(2025, 1, 5)
FIRST_DAY = date(2023, 1, 1)

# Models are trained on data known before this date and evaluated on later data.
TRAINING_CUTOFF = date(2024, 7, 1)
