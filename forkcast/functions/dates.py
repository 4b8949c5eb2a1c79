"""Date expressions. Timestamps are timezone-naive, so the session time zone does not affect them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss.SSS. A plain cast would also accept partial dates and time zone offsets.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse a timestamp in the feed's format. Invalid input yields null, or raises an error if ``strict``."""
    parsed = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Not a valid timestamp: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def date_parts(date: Column, prefix: str) -> dict[str, Column]:
    """Return the ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_day`` columns."""
    return {
        f"{prefix}_year": F.year(date),
        f"{prefix}_month": F.month(date),
        f"{prefix}_day": F.dayofmonth(date),
    }
