"""The default reporting date. It is fixed so that results are reproducible regardless of the run date."""

from datetime import date

DEFAULT_REPORTING_DATE = date(2025, 5, 1)
