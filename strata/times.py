"""Timestamps on the driver that do not depend on the process's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def collect_utc(df: DataFrame) -> list[Row]:
    """``df.collect()`` with every timestamp column as a time in UTC.

    A plain collect gives local times without a zone, which are ambiguous when
    clocks are set back.
    """
    stamps = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    rows = df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in df.columns]).collect()

    def value(row: Row, column: str):
        found = row[column]
        return EPOCH + dt.timedelta(microseconds=found) if column in stamps and found is not None else found

    return [Row(**{c: value(r, c) for c in df.columns}) for r in rows]
