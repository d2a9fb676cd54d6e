"""Queries on the raw files of the photo corpus, before decoding."""

from pyspark.sql import DataFrame, SparkSession

from photomill.cluster import new_scratch_dir
from photomill.operators import corpus
from photomill.plans.ingest import PhotoStore
from photomill.plans.upkeep import write_shards
from photomill.queries.inputs import PHOTOS_SQL, photos
from photomill.sources.tables import read_parquet, read_table, read_tables, table_uri


def skipped_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that the filename filter accepts or would silently skip, by reason."""
    return corpus.count_skipped(read_table(spark, data_dir, "image_files"))


SKIPPED_FILE_REPORT_SQL = r"""
    SELECT
        CASE
            WHEN regexp_matches(path, '(^|/)[._]') THEN 'hidden'
            WHEN length = 0 THEN 'empty'
            WHEN NOT ends_with(path, '.jpg') THEN 'other_ending'
            ELSE 'taken'
        END AS outcome,
        regexp_extract(path, '\.([^./]*)$', 1) AS extension,
        count(*) AS n_files,
        sum(length)::BIGINT AS total_bytes
    FROM image_files
    GROUP BY ALL
"""


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each photo's label from its folder and flag labels that are not a known class."""
    classes = read_table(spark, data_dir, "class_folders")
    return corpus.check_labels(photos(spark, data_dir), classes)


LABEL_FROM_PATH_SQL = f"""
    SELECT
        path,
        label,
        (len(string_split(path, '/')) - 1)::INT AS depth,
        coalesce(label IN (SELECT label FROM class_folders), false) AS known_class
    FROM ({PHOTOS_SQL})
"""


def corpus_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos that feature extraction will load, per label and in total."""
    return corpus.count_labels(photos(spark, data_dir))


CORPUS_LABEL_COUNTS_SQL = f"""
    SELECT
        label,
        count(*) AS n_files,
        sum(length)::BIGINT AS total_bytes,
        (sum(count(*)) OVER ())::BIGINT AS n_total,
        floor(100 * sum(count(*)) OVER () / count(*) OVER () + 0.5) / 100 AS mean_files
    FROM ({PHOTOS_SQL})
    GROUP BY label
"""


def describe_corpus_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the stored schema of the file table, with the label column appended."""
    files = read_parquet(spark, table_uri(data_dir, "image_files"))
    return corpus.describe_schema(corpus.with_label(files))


def rebalance_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write photos to 20 balanced shards regardless of folder skew, and return the assignments."""
    shards = write_shards(photos(spark, data_dir), new_scratch_dir(spark, "shards"))
    return shards.select("path", "length", "shard")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus and then its uploads into a new store, and return the stored versions.

    The uploads are ingested twice to simulate retrying an unacknowledged run; the retry is a no-op.
    """
    store = PhotoStore(spark, new_scratch_dir(spark, "photo-store"))
    files, uploads = read_tables(spark, data_dir, "image_files", "image_uploads")
    store.ingest(files, run_no=1)
    store.ingest(uploads, run_no=2)
    store.ingest(uploads, run_no=2)
    return store.read().drop("upload_id", "content")


INCREMENTAL_INGEST_SQL = """
    WITH offered AS (
        SELECT path, modification_time, length, content, 1 AS run_no, NULL AS upload_id
        FROM image_files
        UNION ALL
        SELECT path, modification_time, length, content, 2, upload_id
        FROM image_uploads
        WHERE content IS NOT NULL
    ), stored AS (
        SELECT * FROM offered
        QUALIFY row_number() OVER (
            PARTITION BY path, modification_time, length ORDER BY run_no, upload_id
        ) = 1
    )
    SELECT
        path, modification_time, length, sha256(content) AS content_sha256, run_no,
        row_number() OVER (
            PARTITION BY path ORDER BY modification_time DESC, run_no DESC, upload_id DESC
        ) = 1 AS is_current
    FROM stored
"""
