"""Split historical tables into batches by arrival time."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros, zeroifnull

from weftline.functions.numbers import integer_divide


def arrival_period(dfs: Sequence[DataFrame], n_periods: int) -> Column:
    """Split the combined ``arrived_at`` range into equal periods and return each row's zero-based period index."""
    arrival_micros = unix_micros("arrived_at")
    arrivals_df = reduce(DataFrame.union, (df.select("arrived_at") for df in dfs))
    min_micros, max_micros = arrivals_df.agg(
        zeroifnull(F.min(arrival_micros)), zeroifnull(F.max(arrival_micros))
    ).first()
    return integer_divide(
        arrival_micros - min_micros, (max_micros - min_micros) // n_periods + 1
    )
