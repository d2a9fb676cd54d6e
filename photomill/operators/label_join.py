"""Skew-resistant join against a per-label lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 16 * 2**20

_SALT_BUCKETS = 64


def join_by_label(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join on ``label`` to a lookup table whose other columns are numeric or boolean.

    Runs an action to estimate the lookup table's size, and broadcasts it if small. Otherwise `df`
    is salted by ``path``, and each lookup row is replicated to the salt buckets its label uses.
    """
    row_bytes = zeroifnull(octet_length("label")) + 8 * len(lookup.columns)
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), "label", how)
    salted = df.withColumn("_salt", pmod(xxhash64("path"), lit(_SALT_BUCKETS)))
    salted_lookup = salted.select("label", "_salt").distinct().join(lookup, "label")
    return salted.join(salted_lookup.hint("merge"), ["label", "_salt"], how).drop(
        "_salt"
    )
