"""Cutoff for late-arriving data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date

GRACE_DAYS = 2


def is_too_late() -> Column:
    """Return whether ``file_date`` is more than ``GRACE_DAYS`` after the UTC date of ``event_time``.

    The predicate depends only on the row itself. A watermark would also depend on earlier batches, and
    would drop on-time rows during a backfill or when a source's clock runs ahead.
    """
    return F.datediff("file_date", utc_date("event_time")) > GRACE_DAYS
