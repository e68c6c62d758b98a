"""A complete set of synthetic input files for the load jobs."""

from dataclasses import dataclass
from datetime import date
from cartloom.sources import files, ratings
from cartloom.storage.scratch import temporary_results


@dataclass(frozen=True)
class Sizes:
    """Row counts to generate. ``log_rows`` applies to each of the two logs."""

    users: int = 500
    items: int = 500
    ratings: int = 300_000
    log_rows: int = 500
