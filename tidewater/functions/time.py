"""Time parts of a timestamp: minute, shifted times, formatted text and hour of day.

Formatting and hour follow the session time zone; jobs set it to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_parts(ts: Column) -> list[Column]:
    return [
        F.date_trunc("minute", ts).alias("minute"),
        (ts + F.expr("INTERVAL 5 MINUTES")).alias("plus_5m"),
        (ts - F.expr("INTERVAL 30 SECONDS")).alias("minus_30s"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("text"),
        F.hour(ts).alias("hour"),
    ]
