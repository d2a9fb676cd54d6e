"""Queries on the source directory listing and the bucket it is synced to."""

from pyspark.sql import DataFrame, SparkSession

from photomill.cluster import new_scratch_dir
from photomill.operators import bucket, class_balance
from photomill.plans.upkeep import audit_coverage, plan_sync
from photomill.queries.inputs import IS_USABLE_SQL
from photomill.sources.tables import read_table, read_tables

_CURRENT_OBJECTS_SQL = """
    SELECT * FROM bucket_writes
    QUALIFY row_number() OVER (
        PARTITION BY object_key ORDER BY last_modified DESC, write_id DESC
    ) = 1
"""


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class folder's entry count alongside the mean to show class imbalance."""
    entries, classes = read_tables(spark, data_dir, "source_entries", "class_folders")
    return class_balance.entries_per_class(entries, classes)


CLASS_BALANCE_REPORT_SQL = """
    SELECT
        label,
        count(folder) AS n_entries,
        floor(100 * sum(count(folder)) OVER () / count(*) OVER () + 0.5) / 100 AS mean_entries
    FROM class_folders LEFT JOIN source_entries ON folder = label
    GROUP BY label
"""


def class_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each class folder's entries by type to reconcile entry and labelled photo counts."""
    entries, classes = read_tables(spark, data_dir, "source_entries", "class_folders")
    return class_balance.count_entries_by_type(entries, classes)


CLASS_COUNT_GAPS_SQL = """
    WITH entries AS (
        SELECT *, coalesce(
            NOT is_dir AND size_bytes > 0 AND ends_with(entry_name, '.jpg')
            AND NOT regexp_matches(folder || '/' || entry_name, '(^|/)[._]'), false
        ) AS is_photo
        FROM source_entries
    )
    SELECT
        label,
        count(*) FILTER (folder = label) AS n_entries,
        count(*) FILTER (folder = label AND is_photo) AS n_photos,
        count(*) FILTER (folder = label AND is_dir) AS n_subfolders,
        count(*) FILTER (folder = label AND NOT is_dir AND NOT is_photo) AS n_skipped,
        count(*) FILTER (folder <> label AND is_photo) AS n_nested_photos
    FROM class_folders LEFT JOIN entries ON split_part(folder, '/', 1) = label
    GROUP BY label
"""


def class_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth per class for capacity planning and tracking class imbalance."""
    entries, classes = read_tables(spark, data_dir, "source_entries", "class_folders")
    return class_balance.monthly_growth(entries, classes)


CLASS_GROWTH_SQL = """
    WITH monthly AS (
        SELECT
            label,
            date_trunc('month', make_timestamp(epoch_us(modification_time)))::DATE AS month_start,
            count(*) AS n_files,
            coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
        FROM source_entries JOIN class_folders ON folder = label
        WHERE NOT is_dir AND modification_time IS NOT NULL
        GROUP BY ALL
    )
    SELECT
        *,
        (sum(n_files) OVER (PARTITION BY label ORDER BY month_start))::BIGINT AS n_files_so_far,
        n_files / sum(n_files) OVER (PARTITION BY month_start) AS share_of_month
    FROM monthly
"""


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles per class to size batches and detect oversized photos."""
    return class_balance.size_quantiles(read_table(spark, data_dir, "source_entries"))


def sync_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new and changed files to sync to the bucket, with the reason for each."""
    entries, write_events = read_tables(
        spark, data_dir, "source_entries", "bucket_writes"
    )
    return plan_sync(
        entries, write_events, new_scratch_dir(spark, "sync-manifest")
    ).manifest


SYNC_MANIFEST_SQL = f"""
    WITH files AS (
        SELECT *, 'train/' || if(folder = '', '', folder || '/') || entry_name AS object_key
        FROM source_entries
        WHERE NOT is_dir AND size_bytes IS NOT NULL AND modification_time IS NOT NULL
    )
    SELECT
        object_key,
        files.size_bytes,
        CASE
            WHEN write_id IS NULL THEN 'new'
            WHEN objects.size_bytes IS DISTINCT FROM files.size_bytes THEN 'size'
            WHEN modification_time > last_modified THEN 'newer'
        END AS reason
    FROM files LEFT JOIN ({_CURRENT_OBJECTS_SQL}) AS objects USING (object_key)
    WHERE reason IS NOT NULL
"""


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current object count and total bytes under each bucket prefix, at every depth."""
    return bucket.inventory_by_prefix(read_table(spark, data_dir, "bucket_writes"))


BUCKET_INVENTORY_SQL = f"""
    WITH beginnings AS (
        SELECT *, left(object_key, unnest(range(length(object_key) + 1))) AS prefix
        FROM ({_CURRENT_OBJECTS_SQL})
    )
    SELECT
        prefix,
        count(*) AS n_objects,
        coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
        count(*) - count(size_bytes) AS n_unknown_size,
        max(last_modified) AS last_modified
    FROM beginnings
    WHERE prefix = '' OR ends_with(prefix, '/')
    GROUP BY prefix
"""


def approx_corpus_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct objects written to the bucket."""
    return bucket.estimate_monthly_growth(read_table(spark, data_dir, "bucket_writes"))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos with and without valid features, and orphaned feature rows, per folder."""
    write_events, features = read_tables(
        spark, data_dir, "bucket_writes", "feature_vectors"
    )
    return audit_coverage(
        write_events, features, new_scratch_dir(spark, "keys-to-featurize")
    )


FEATURE_COVERAGE_SQL = f"""
    WITH photos AS (
        SELECT DISTINCT object_key, true AS is_photo
        FROM bucket_writes
        WHERE ends_with(object_key, '.jpg') AND NOT regexp_matches(object_key, '(^|/)[._]')
    ), featurized AS (
        SELECT
            regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/', '') AS object_key,
            count(*) AS n_rows,
            count(*) FILTER ({IS_USABLE_SQL}) AS n_usable
        FROM feature_vectors
        GROUP BY ALL
    )
    SELECT
        regexp_replace(object_key, '/?[^/]*$', '') AS folder,
        count(is_photo) AS n_photos,
        count(is_photo) FILTER (n_usable > 0) AS n_covered,
        count(is_photo) FILTER (n_usable = 0) AS n_faulty,
        count(is_photo) FILTER (n_rows IS NULL) AS n_missing,
        coalesce(sum(n_rows) FILTER (is_photo IS NULL), 0)::BIGINT AS n_orphans
    FROM photos FULL JOIN featurized USING (object_key)
    GROUP BY ALL
"""
