"""Split a DataFrame into batches by time, and find the dates that a batch affects."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.instants import utc_day


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split a DataFrame into batches covering equal intervals of arrival time."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(arrival_col)), F.unix_micros(F.max(arrival_col))
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // n_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval - 1)
        )
        yield df.filter(F.col(arrival_col).between(*bounds))


def collect_written_days(lines: DataFrame) -> list[str]:
    """Return the distinct non-null UTC dates of ``written_at`` as ISO strings."""
    days = lines.select(utc_day("written_at").alias("day")).dropna().distinct()
    return [day for (day,) in days.select(F.col("day").cast("string")).collect()]
