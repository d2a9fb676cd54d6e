"""Per-label PCA for measuring how well each class compresses."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, pmod, xxhash64

from photomill.cluster import checkpoint, ship_package
from photomill.defaults import FEATURE_DIM, N_COMPONENTS
from photomill.functions.arrays import CHUNK_ROWS, iter_matrices
from photomill.operators.feature_table import labelled_rows, filter_valid_vectors
from photomill.operators.folding import (
    FAN_IN,
    LABEL_PARTIAL_FIELDS,
    Batches,
    serialize_label_partials,
    merge_by_label,
    total,
)
from photomill.operators.label_join import join_by_label
from photomill.operators.moments import Scatter, centre

# Maximum rows of one label aggregated per task. Shards are smaller if cores would otherwise idle.
MAX_SHARD_ROWS = 50_000
_SHARDS_PER_CORE = 3


class _Spectrum(NamedTuple):
    """A label's vector count and the eigenvalues of its scatter matrix, in ascending order."""

    n_rows: int
    eigenvalues: np.ndarray


def variance_per_label(
    df: DataFrame,
    k: int = N_COMPONENTS,
    width: int = FEATURE_DIM,
    max_shard_rows: int = MAX_SHARD_ROWS,
) -> DataFrame:
    """Compute total and explained variance for each label whose valid vectors are not all equal.

    Rows are first counted per label, without reading the vectors. Large labels are salted into
    shards whose scatter matrices are merged. Labels with fewer rows than features use the Gram
    matrix, which has the same nonzero eigenvalues and is much smaller.
    """

    def summarize_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        label, slot, label_size = (part.as_py() for part in key)
        if label_size <= min(width, shard_rows):
            _, deviations = centre(np.vstack(list(iter_matrices(batches, "features"))))
            summary = _Spectrum(
                len(deviations), np.linalg.eigvalsh(deviations @ deviations.T)
            )
        else:
            summary = total(map(Scatter.of, iter_matrices(batches, "features")))
        yield serialize_label_partials({label: summary}, slot)

    def finalize(summary: Scatter | _Spectrum) -> dict:
        if isinstance(summary, Scatter):
            summary = _Spectrum(summary.count, np.linalg.eigvalsh(summary.products()))
        eigvals = summary.eigenvalues[::-1][: summary.n_rows - 1].clip(0)
        sums = {
            "whole": eigvals.sum(),
            "first": eigvals[:1].sum(),
            "kept": eigvals[:k].sum(),
        }
        return {"n_rows": summary.n_rows, **sums}

    spark = df.sparkSession
    ship_package(spark)
    labelled = labelled_rows(df)
    sizes = checkpoint(labelled.groupBy("label").agg(count("*").alias("size")))
    max_size, n_rows = (
        value or 0 for value in sizes.agg(F.max("size"), F.sum("size")).first()
    )
    n_cores = spark.sparkContext.defaultParallelism
    shard_rows = min(
        max(n_rows // (_SHARDS_PER_CORE * n_cores), CHUNK_ROWS), max_shard_rows
    )
    n_partitions = max(n_cores, n_rows // shard_rows)
    salt = pmod(xxhash64("path"), ceil(col("size") / shard_rows)).cast("int")
    partials = (
        join_by_label(filter_valid_vectors(labelled, width), sizes)
        .select("label", salt.alias("slot"), "size", "features")
        .repartition(n_partitions, "label", "slot")
        .groupBy("label", "slot", "size")
        .applyInArrow(summarize_shard, LABEL_PARTIAL_FIELDS)
    )
    schema = "n_rows bigint, whole double, first double, kept double"
    spectra = merge_by_label(
        partials, math.ceil(max_size / shard_rows), finalize, schema, FAN_IN
    )
    eigenvalue_sum = col("whole")
    return spectra.filter(eigenvalue_sum > 0).select(
        "label",
        "n_rows",
        (eigenvalue_sum / (col("n_rows") - 1)).alias("variance_sum"),
        (col("first") / eigenvalue_sum).alias("first_ratio"),
        least(col("kept") / eigenvalue_sum, lit(1.0)).alias("kept_variance"),
    )
