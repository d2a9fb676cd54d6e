"""Tests for directory sources, sinks and batch tables."""

import re
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import spark_partition_id

from photomill.cluster import settings, spread
from photomill.errors import SchemaMismatchError
from photomill.operators.class_balance import entries_per_class
from photomill.operators.images import with_path_and_label
from photomill.sources.locations import (
    is_complete,
    require_non_overlapping,
    sibling_uri,
)
from photomill.sources.sinks import (
    read_arrays,
    read_csv,
    write_arrays,
    write_csv,
    write_parquet,
)
from photomill.sources.tables import read_features
from tests.support import handmade
from tests.support.compare import executed_plan

FILES = handmade.image_files() + [
    handmade.file("corpus/Plum/slow.jpg._COPYING_", b"half"),
    handmade.file("corpus/Fig._COPYING_/a.jpg", b"whole"),
]


@pytest.fixture(scope="module", params=["mounted", "store"])
def uri_of(request, spark, tmp_path_factory):
    """Yield a function mapping a local directory to a file URI or a Hadoop-only ViewFs URI."""
    base = tmp_path_factory.getbasetemp()
    prefix = f"file:{base}" if request.param == "mounted" else "viewfs://store/bucket"
    with settings(spark, {"fs.viewfs.mounttable.store.link./bucket": base.as_uri()}):
        yield lambda directory: f"{prefix}/{directory.relative_to(base)}"


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return handmade.write_tree(
        tmp_path_factory.mktemp("tree") / "_my [100%] photos", FILES
    )


@pytest.mark.parametrize("split_bytes", ["128m", "16k"])
def test_single_row_group_table_is_repartitioned_across_all_cores(
    spark, tmp_path, split_bytes
):
    df = spark.range(0, 40_000, 1, 1).selectExpr("xxhash64(id) AS noise")
    conf = {"spark.sql.files.openCostInBytes": "1k"}
    conf["spark.sql.files.maxPartitionBytes"] = split_bytes
    with settings(spark, conf):
        single_file_df = write_parquet(df, str(tmp_path / "one"))
        assert (
            spread(single_file_df).select(spark_partition_id()).distinct().count() >= 4
        )
        multi_file_df = write_parquet(df.repartition(4), str(tmp_path / "many"))
        assert "Exchange" not in executed_plan(spread(multi_file_df))


def test_image_source_origins_resolve_to_file_paths(spark, tmp_path):
    files = handmade.image_files()[:7]
    root = handmade.write_tree(tmp_path, files)
    decoded_df = (
        spark.read.format("image")
        .load(root, recursiveFileLookup=True)
        .select("image.*")
    )
    result = with_path_and_label(decoded_df).select("path", "nChannels")
    assert dict(result.collect()) == {f"{root}/{file[0]}": 3 for file in files}


def test_overwrite_is_opt_in_and_replaces_all_data(spark, tmp_path):
    uri = str(tmp_path / "table")
    write_parquet(spark.range(0, 100, 1, 4), uri)
    with pytest.raises(AnalysisException, match="already exists"):
        write_parquet(spark.range(1), uri)
    assert write_parquet(spark.range(1), uri, overwrite=True).collect() == [(0,)]
    assert is_complete(spark, uri)


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_overwrite_rejects_paths_that_are_not_previous_outputs(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for unrelated_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(unrelated_path), overwrite=True)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_legacy_layout_applies_to_one_write_only(spark, tmp_path):
    df = spark.createDataFrame([([1.0, None],)], "features array<float>").coalesce(1)
    for legacy, column_path in (
        (True, "features.bag.array"),
        (False, "features.list.element"),
    ):
        out_dir = tmp_path / column_path
        assert (
            write_parquet(df, str(out_dir), legacy_layout=legacy).collect()
            == df.collect()
        )
        assert (
            pq.ParquetFile(next(out_dir.glob("*.parquet"))).schema.column(0).path
            == column_path
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = [*'a ,"\\\n\r\t#N\0', "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = [None] + [
        "".join(chars) for n in range(4) for chars in product(alphabet, repeat=n)
    ]
    schema = "first string, id int, last string"
    rows = [(text, index, text) for index, text in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert read_csv(spark, str(tmp_path / "csv"), schema).sort("id").collect() == rows
    headers = [
        file.read_bytes().split(b"\n")[0] for file in (tmp_path / "csv").glob("*.csv")
    ]
    assert len(headers) > 1 and set(headers) == {b"first,id,last"}


def test_array_round_trip_preserves_shape_and_precision(spark, tmp_path):
    arrays = {
        "matrix": np.random.default_rng(0).normal(size=(3, 5)).T,
        "count": 2**53 - 1,
    }
    write_arrays(spark, str(tmp_path / "arrays"), arrays)
    np.testing.assert_equal(read_arrays(spark, str(tmp_path / "arrays")), arrays)


def test_read_features_supports_dense_sparse_and_null_vectors(spark, tmp_path):
    vectors = {"a": Vectors.dense(1, 2), "b": Vectors.sparse(2, {1: 3}), "c": None}
    rows = [(path, "x", vector) for path, vector in vectors.items()]
    write_parquet(
        spark.createDataFrame(rows, ["path", "label", "features"]), str(tmp_path / "t")
    )
    result = read_features(spark, str(tmp_path / "t")).select("path", "features")
    assert dict(result.collect()) == {"a": [1, 2], "b": [0, 3], "c": None}


def test_read_features_rejects_mismatched_schema(spark, tmp_path):
    write_parquet(spark.sql("SELECT 'a' path, array(1) features"), str(tmp_path / "t"))
    with pytest.raises(
        SchemaMismatchError, match="label is missing.*features is array<int>"
    ):
        read_features(spark, str(tmp_path / "t"))


def test_overlap_check_rejects_nested_paths_and_allows_siblings(spark):
    require_non_overlapping(spark, "/data/out/", sibling_uri("/data/out/", "_csv"))
    with pytest.raises(ValueError, match="overlap"):
        require_non_overlapping(spark, "/data/photos/inner", "file:///data/photos/")


def test_write_csv_splits_large_partition_into_files_with_headers(spark, tmp_path):
    write_csv(spark.range(0, 10_000, 1, 1), str(tmp_path / "csv"))
    parts = [file.read_text().splitlines() for file in (tmp_path / "csv").glob("*.csv")]
    assert sorted(len(lines) - 1 for lines in parts) == [1808, 4096, 4096]
    assert {lines[0] for lines in parts} == {"id"}
    rows = read_csv(spark, str(tmp_path / "csv"), "id long").collect()
    assert sorted(row.id for row in rows) == list(range(10_000))
