"""Tests for batch job outputs, reruns and failure recovery."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from photomill.cluster import settings
from photomill.plans import upkeep
from photomill.plans.learn import Classifier
from photomill.plans.resume import ResumableRun
from photomill.sources.tables import read_table, read_tables
from tests.support import handmade
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.handmade import file
from tests.support.networks import counting_network, failing_network

N_DECODABLE = 57
UNDECODABLE = ["corpus/Plum/cut.jpg", "corpus/Plum/junk.jpg"]


@pytest.fixture
def files(spark, handmade_dir):
    return read_table(spark, handmade_dir, "image_files")


@pytest.fixture
def uploads(spark, handmade_dir):
    return read_table(spark, handmade_dir, "image_uploads")


@pytest.fixture
def tree(tmp_path):
    return handmade.write_tree(tmp_path / "photos", handmade.image_files())


def test_resume_avoids_reprocessing_and_ignores_uncommitted_chunks(
    spark, files, tmp_path
):
    uri, (network, counter) = str(tmp_path / "run"), counting_network(spark)
    assert not ResumableRun(spark, uri).attempt(
        files, network, n_chunks=3, max_chunks=1
    )
    staged_paths = set((tmp_path / "run/pending").rglob("*"))
    with pytest.raises(Exception, match="out of order"):
        ResumableRun(spark, uri).attempt(files, failing_network())
    run = ResumableRun(spark, uri)
    uncommitted_dir = Path(run.chunks.new_folder(2))
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(run.read().toArrow(), uncommitted_dir / "part-0.parquet")

    assert not run.is_complete()
    assert run.attempt(files, network, n_chunks=2)
    assert run.attempt(files, failing_network())
    rows = index_by_key(run.read(), "path")
    assert len(rows) == counter.value == N_DECODABLE
    assert {row["attempt"] for row in rows.values()} == {1, 2}
    assert sorted(index_by_key(run.undecodable(), "path")) == UNDECODABLE
    assert set((tmp_path / "run/pending").rglob("*")) == staged_paths


def test_quarantine_routes_each_row_to_exactly_one_table(spark, handmade_dir, tmp_path):
    df = read_table(spark, handmade_dir, "feature_vectors")
    valid_df, quarantine_df = upkeep.quarantine_invalid_features(
        df, str(tmp_path / "screened")
    )
    assert_same_rows(valid_df.union(quarantine_df.drop("reason")), collect_rows(df))
    assert spark.read.parquet(str(tmp_path / "screened/table=quarantine")).count() == 7


def test_sync_plan_and_coverage_audit_report_pending_work(
    spark, handmade_dir, tmp_path
):
    table_names = "source_entries", "bucket_writes", "feature_vectors"
    entries_df, writes_df, features_df = read_tables(spark, handmade_dir, *table_names)
    assert (
        upkeep.plan_sync(entries_df, writes_df, str(tmp_path / "manifest")).n_unreadable
        == 3
    )
    coverage = collect_rows(
        upkeep.audit_coverage(writes_df, features_df, str(tmp_path / "pending"))
    )
    pending_keys = pq.read_table(tmp_path / "pending")["object_key"].to_pylist()
    assert (
        len(set(pending_keys))
        == sum(row["n_faulty"] + row["n_missing"] for row in coverage)
        > 0
    )


def test_classifier_round_trips_and_rejects_overwrite(spark, tmp_path):
    noise = np.random.default_rng(0).normal(0, 0.1, (60, 3))
    df = handmade.make_vector_df(
        spark, np.tile(np.eye(3), (20, 1)) + noise, ["x", "y", "z"]
    )
    classifier = Classifier.train(df, k=2)
    uri = str(tmp_path / "classifier")
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, uri)
    classifier.save(uri)
    with pytest.raises(FileExistsError):
        classifier.save(uri)
    predictions = collect_rows(Classifier.load(spark, uri).predict(df))
    assert_same_rows(classifier.predict(df), predictions)
    assert all(row["predicted"] == row["label"] for row in predictions)


def parquet_codecs(directory: Path) -> set[str]:
    footers = (pq.read_metadata(path) for path in directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }
