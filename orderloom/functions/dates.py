"""Date and timestamp_ntz expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(column: str) -> Column:
    """Parse a string column as a strict yyyy-MM-dd date, returning null if invalid."""
    text = F.col(column)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp_ntz as yyyy-MM."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a literal for Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the time bucket index. Timestamps in one bucket are less than ``seconds`` apart."""
    return F.floor((timestamp - start_of_day(date.min)).cast("bigint") / seconds)
