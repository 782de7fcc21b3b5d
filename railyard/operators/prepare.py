"""Trip preparation steps: enrichment, arrival truncation and re-typing after a text export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import delay_hours, is_delayed_flag

_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add ``is_delayed``, departure ``trip_year/month/day`` and signed ``delay_hr`` to every row.

    ``is_delayed`` is ``'Yes'`` only for a status of exactly ``'Delayed'``; it
    reflects the recorded status and may disagree with ``delay_hr > 0``.
    """
    return trips.withColumns(
        {
            "is_delayed": is_delayed_flag("trip_status"),
            "trip_year": F.year("departure_time").cast("int"),
            "trip_month": F.month("departure_time").cast("int"),
            "trip_day": F.dayofmonth("departure_time").cast("int"),
            "delay_hr": delay_hours(),
        }
    )


def truncate_arrival(trips: DataFrame) -> DataFrame:
    """Replace ``arrival_time`` with its calendar date (type date); NULL stays NULL."""
    return trips.withColumn("arrival_time", F.to_date("arrival_time"))


def parse_trip_time(text: str) -> F.Column:
    """Parse ``'yyyy-MM-dd HH:mm:ss'`` or a bare ``'yyyy-MM-dd'`` (midnight) to a timestamp without zone.

    Any other non-NULL text fails the job through ``raise_error`` instead of
    silently becoming NULL.
    """
    c = F.col(text)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(c.rlike(_DATE_TIME), F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(c.rlike(_DATE_ONLY), F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd")))
        .otherwise(F.raise_error(F.concat(F.lit("unparseable trip time: "), c)).cast("timestamp_ntz"))
    )


def parse_trip_times(text_trips: DataFrame) -> DataFrame:
    """Re-type ``departure_time`` and ``arrival_time`` of trips loaded from text."""
    return text_trips.withColumns(
        {"departure_time": parse_trip_time("departure_time"), "arrival_time": parse_trip_time("arrival_time")}
    )
