"""Date and time helpers. POS timestamps have no time zone, so the session time zone is ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    substring_index,
    trunc,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def readable_time(text: ColumnOrName) -> Column:
    """The time in a text that is exactly `yyyy-MM-dd HH:mm:ss` and on the calendar, else null."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Return the date of a timestamp string, or null if it cannot be parsed."""
    return readable_time(text).cast("date")


def with_parsed_timestamp(df: DataFrame, text: str = "timestamp") -> DataFrame:
    """Parse column `text` into `moment` (timestamp) and `fecha` (date); drop unparseable rows."""
    # Explode blocks predicate pushdown: the filter would otherwise be pushed below the projection
    # and parse every string twice.
    parsed = df.withColumn("moment", explode(array(readable_time(text))))
    return parsed.filter(isnotnull("moment")).withColumn(
        "fecha", col("moment").cast("date")
    )


def time_text(moment: ColumnOrName) -> Column:
    """A time as `yyyy-MM-dd HH:mm:ss`; `date_format` would shift it in a daylight-saving gap."""
    return substring_index(as_column(moment).cast("string"), ".", 1)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing `date`."""
    return trunc(date, "week")


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Return wall-clock seconds since 1970-01-01, without time zone conversion."""
    return (as_column(moment) - expr(_EPOCH)).cast("long")
