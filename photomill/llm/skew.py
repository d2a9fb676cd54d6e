"""Salted joins that add per-key aggregates or lookup values to rows with skewed keys.

Rows are salted into 64 buckets. Each key's values are replicated only to the salts its rows use, so
small groups add no overhead. Both sides of the join are plain shuffles, which adaptive query
execution can split further. Join keys must not be null; wrap a nullable column in a struct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

_N_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Column | str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, dropping groups that fail `having`."""
    salted = _with_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(_collect_distinct_salts(), *aggregates)
    return _join_groups(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def with_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, spread_by: Column | str
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key."""
    salted = _with_salt(df, spread_by)
    groups = (
        salted.groupBy(*keys).agg(_collect_distinct_salts()).join(lookup_df, list(keys))
    )
    return _join_groups(salted, groups, keys, "left")


def _with_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_N_SALTS)).cast("int"))


def _collect_distinct_salts() -> Column:
    """Collect distinct salts into a bitmask, which keeps the aggregate small and avoids a sort."""
    mask = expr("bit_or(shiftleft(1L, _salt))").alias("used")
    return struct(
        mask, F.min("_salt").alias("low"), F.max("_salt").alias("high")
    ).alias("_salts")


def _join_groups(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salt_range = sequence("_salts.low", "_salts.high")
    salts = F.filter(salt_range, lambda salt: getbit("_salts.used", salt) == 1)
    replicated = groups.withColumn("_salt", explode(salts)).drop("_salts")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise
    # broadcast millions of rows.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
