"""Helpers for building small text DataFrames. All text is synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc_rank doc_hash size n name first line stay kept fingerprint root ids fold cell draw "
    "host path rule place passages message_id a.b"
).split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def table(spark: SparkSession, rows: list[tuple], **fields: pa.DataType) -> DataFrame:
    """Create a DataFrame with three partitions and dummy values for all `CONFLICTING_COLUMNS`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id, text, lang, source``. Omitted trailing values are null."""
    str_type = pa.string()
    return table(
        spark, rows, doc_id=pa.int64(), text=str_type, lang=str_type, source=str_type
    )


def edge_case_rows() -> list[tuple]:
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "One"),
        (905, "ÉCOLE École\u00a0école 漢字 🙂🙂\r\nİstanbul \x00 <|endoftext|>"),
        (906, prose(906, 40)),
        (906, prose(906, 40)),
        (907, prose(907, 30)),
        (907, prose(908, 30)),
        (None, prose(909, 25)),
        (None, None),
        (-5, prose(910, 12)),
        (2**63 - 1, prose(911, 12)),
        (908, prose(912, 60_000)),
    ]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    reachable = {node: {node} for node in nodes}
    for a, b in edges:
        if reachable[a] is not reachable[b]:
            reachable[a] |= reachable[b]
            reachable.update(dict.fromkeys(reachable[b], reachable[a]))
    return reachable


def staged_table_purposes(staging_dir: Path) -> list[str]:
    """Return the sorted purpose prefixes of the tables in a shared staging directory."""
    return sorted(folder.name.rpartition("-")[0] for folder in staging_dir.iterdir())


def id_sort_key(row: tuple) -> tuple:
    return row[0] is None, row[0] or 0
