"""Size checks for the few inputs that travel to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TooLargeToBroadcast(ValueError):
    pass


def bounded(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Return ``df`` marked for broadcast after checking it has at most ``max_rows`` rows.

    Used only for fixed word lists and model-sized tables (word lists, label
    sets, codebooks, centres) whose size does not grow with the data.
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        raise TooLargeToBroadcast(f"{what} has more than {max_rows} rows; it is expected to be a small fixed list")
    return F.broadcast(df)
