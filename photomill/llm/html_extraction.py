"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM reads a page's blocks in order, each as a tag-path and a hashed-word vector, so
every prediction uses the whole page as context (Leonhardt et al., 2020, "Boilerplate Removal using
a Neural Sequence Labeling Model"). Extraction is a single map over the pages, with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from photomill.cluster import ship_package
from photomill.llm.batches import slices_by_size
from photomill.llm.bilstm import BiLstm, train_bilstm
from photomill.llm.html_blocks import Page
from photomill.llm.html_features import extract_block_features
from photomill.llm.html_training import generate_labelled_pages
from photomill.llm.text import null_to_empty

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 128 << 10
N_LAYOUTS = 500

_BYTES_PER_SLICE = 1 << 20
_SAMPLING_RANGE = 1 << 62


def fit_block_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    seed: int = 0,
) -> BiLstm:
    """Train on a seeded sample of up to `sample_pages` pages, each at most `sample_page_bytes`.

    Labels are derived from the pages' markup. If the input is empty, the model is trained on
    synthetic layouts only.
    """
    sample_hash = pmod(
        xxhash64(lit(seed), "page_id", octet_length("html")), lit(_SAMPLING_RANGE)
    )
    fraction = min(1.0, 2 * sample_pages / max(pages.count(), 1))
    candidates = pages.filter(
        (octet_length("html") <= sample_page_bytes)
        & (sample_hash <= fraction * _SAMPLING_RANGE)
    )
    sample = [
        row.html
        for row in candidates.orderBy(sample_hash, "html")
        .select("html")
        .take(sample_pages)
    ]
    examples, labels = zip(*generate_labelled_pages(sample, N_LAYOUTS, seed))
    end_offsets = np.cumsum([len(page_labels) for page_labels in labels])
    return train_bilstm(
        np.split(extract_block_features(examples), end_offsets[:-1]), labels, seed=seed
    )


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` that the labeller classifies as main text.

    Character references are decoded, ASCII whitespace within a block collapses to one space, and
    blocks are joined by a blank line. A null, empty or all-boilerplate page gives an empty string.
    Pages are never truncated by length or depth, and each row is processed independently.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(batch, _BYTES_PER_SLICE):
                yield pa.array(
                    extract_main_text_batch(batch[row_slice].to_pylist(), labeller),
                    pa.string(),
                )

    html = make_valid_utf8(null_to_empty("html"))
    # Mark the UDF nondeterministic, or a filter on the text would make the optimizer run it twice.
    return pages.withColumn("text", extract.asNondeterministic()(html))


def extract_main_text_batch(html_docs: Sequence[str], labeller: BiLstm) -> list[str]:
    """Extract the main text of several pages using batched inference."""
    pages = [Page(html) for html in html_docs]
    logits = labeller.logits(
        extract_block_features(pages), [len(page.blocks) for page in pages]
    )
    is_main = iter((logits > 0).tolist())
    return [
        "\n\n".join(block.text for block in page.blocks if next(is_main))
        for page in pages
    ]
