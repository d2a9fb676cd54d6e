"""Queries that run each text operator on a full table. Each takes ``(spark, data_dir)``."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string

from photomill.llm.bpe import N_TOKENS, OutputColumn, encode_documents, load_tokenizer
from photomill.llm.bpe_codec import ByteBpe
from photomill.llm.exact_duplicates import find_exact_duplicate_groups
from photomill.llm.fuzzy_lines import dedup_lines
from photomill.llm.html_extraction import extract_main_text, fit_block_labeller
from photomill.llm.language_model import score_documents
from photomill.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from photomill.llm.near_duplicates import find_near_duplicate_groups
from photomill.llm.quality import evaluate_quality
from photomill.llm.threads import build_threads
from photomill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    is_low_quality_html,
)
from photomill.sources.tables import read_parquet, table_uri

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    return read_parquet(spark, table_uri(data_dir, name), SCHEMAS[name])


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat transcripts in reply order, with quoted text removed."""
    return build_threads(read_text_table(spark, data_dir, "conversations"))


# Reference SQL for `conversation_threads` when no message quotes another and turns are distinct.
TRANSCRIPTS_IN_TURN_ORDER_SQL = """
    SELECT conv_id,
           string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                      ORDER BY turn) AS transcript
    FROM conversations GROUP BY conv_id
"""


def interpolated_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_text_table(spark, data_dir, "documents")
    return score_documents(docs, held_out=fold == 1, deleted=fold == 0).scores


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages = read_text_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    outputs = {
        "n_tokens": N_TOKENS,
        "ids_sha256": OutputColumn(pa.string(), _ids_sha256),
        "decoded_sha256": OutputColumn(pa.string(), _decoded_sha256),
    }
    return encode_documents(docs, load_tokenizer(spark), outputs).drop("text")


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and result under cutoffs calibrated per language."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "failed_rules"]
    return evaluate_quality(docs, labels).select(
        "doc_id", *signal_columns, *result_columns
    )


def trie_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalisation."""
    return find_exact_duplicate_groups(
        read_text_table(spark, data_dir, "documents")
    ).drop("normalised")


TRIE_EXACT_DEDUP_SQL = r"""
    WITH plain AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM plain WINDOW copies AS (PARTITION BY text)
"""


def url_template_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by `URL_RULES`, or by its template's rate of low-quality pages."""
    return classify_urls(
        read_text_table(spark, data_dir, "pages"),
        is_low_quality_html("html"),
        URL_RULES,
    )


# Reference SQL for the rule-based part of `url_template_filter`.
URL_RULE_VERDICTS_SQL = """
    WITH rules(host, path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
               ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), urls AS (
        SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
               regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
        FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)
    )
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, verdict
    FROM urls u
    LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def knapsack_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling 5, 2, 1."""
    sizes = compute_document_sizes(read_text_table(spark, data_dir, "documents"))
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def covering_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 4.
    """
    groups = find_near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def _ids_sha256(codec: ByteBpe, ids: np.ndarray) -> str:
    return sha256(ids.astype("<u4")).hexdigest()


def _decoded_sha256(codec: ByteBpe, ids: np.ndarray) -> str:
    return sha256(codec.decode(ids).encode()).hexdigest()
