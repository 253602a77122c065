"""Column helpers for operators that accept DataFrames with arbitrary schemas."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

# Types that cannot be hashed, or whose least significant bit may change on recomputation.
_UNSTABLE_TYPES = ("map<", "variant", "double", "float")


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(
        operator.and_, (named(name).isNotNull() for name in col_names), lit(True)
    )


def stable_hash(df: DataFrame) -> Column:
    """Return a row hash that is deterministic across task retries."""
    stable_cols = [
        named(name)
        for name, dtype in df.dtypes
        if not any(unstable in dtype for unstable in _UNSTABLE_TYPES)
    ]
    return xxhash64(lit(0), *stable_cols)


def check_disjoint_columns(left_cols: Sequence[str], right_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if the two lists share a column name, ignoring case."""
    if duplicates := {name.lower() for name in left_cols} & {
        name.lower() for name in right_cols
    }:
        raise ValueError(
            f"both tables have {', '.join(sorted(duplicates))}; rename it in one of them"
        )
