"""Synthetic shop data for the tests. Output is deterministic for a given seed."""

from datetime import date

# Inclusive date range of the synthetic ratings and logs.
GENERATED_DAYS = (date(2024, 2, 5), date(2024, 3, 31))
