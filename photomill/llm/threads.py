"""Reconstruct conversation threads from quoted replies, and format them with the quotes removed.

Quoted passages are joined by hash to the earliest message in the same ``conv_id`` that has them
unquoted. This gives each message a parent, forming a reply tree. The tree is split into threads: a
message's first reply continues its thread, and each further reply starts a new one.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    isnull,
    lag,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    nvl,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from photomill.cluster import ship_package
from photomill.llm.quotes import parse_message
from photomill.llm.skew import with_group_aggregates, with_lookup
from photomill.llm.staging import stage
from photomill.llm.text import MAX_LONG, null_to_empty

MESSAGES_PER_ROW = 256
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# Turns are sorted within blocks of 2^12, and those blocks within blocks of 2^20, so no task holds
# all of a long conversation, whether its turns are sequence numbers or timestamps.
_BLOCK_BITS = (12, 20)

_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "hash": pa.int64(), "length": pa.int32()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from each ``conv_id, turn, role, text`` message and link it to its parent.

    ``parent`` is the ``message_id`` of the earlier message quoted at the shallowest level, with
    ties broken by the most quoted text. In that case ``by_quote`` is true. A message with no
    matching quote falls back to the previous turn. Messages are ordered by turn, with nulls last
    and deterministic tie-breaking. Rows are deduplicated, null text is treated as empty, null ids
    form one conversation, and a message with a null turn can only get a parent by quoting.
    """
    parsed = stage(_parse_messages(messages), "messages")
    keyed = parsed.drop("passages").withColumn("turn_key", struct("conv_id", "turn"))
    linked = with_lookup(
        keyed, _find_previous_turn(parsed), ["turn_key"], spread_by="message_id"
    )
    linked = linked.join(_find_most_quoted(parsed), "message_id", "left")
    parent = coalesce("quoted", "before")
    return linked.select(
        *("message_id", "conv_id", "turn", "role", "text", "place"),
        parent["message_id"].alias("parent"),
        parent["turn"].alias("parent_turn"),
        col("quoted").isNotNull().alias("by_quote"),
    )


def build_threads(
    messages: DataFrame,
    *,
    messages_per_row: int = MESSAGES_PER_ROW,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Build threads from `link_replies`. Each message is in exactly one, ordered after its parent.

    Each row has the ``conv_id``, the thread's ``first_turn``, the turn it ``replies_to``, its
    ``messages``, and a ``transcript`` that formats each role and text with `template`. Null roles
    render as "unknown" in the transcript. Long threads are split into rows numbered by ``part``.
    """
    if messages_per_row < 1:
        raise ValueError(f"A row needs at least one message, got {messages_per_row}")
    replies = stage(link_replies(messages), "replies")
    with_positions = replies.join(_compute_thread_positions(replies), "message_id")
    message = struct("turn", "role", "text", "by_quote").alias("m")
    entry = struct("position", "parent_turn", message)
    part = expr(f"position div {messages_per_row} AS part")
    parts = with_positions.groupBy("conv_id", "head", "first_turn", part).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    formatted_messages = transform(
        "entries.m",
        lambda m: format_string(template, nvl(m.role, lit("unknown")), m.text),
    )
    return parts.select(
        "conv_id",
        "first_turn",
        "part",
        col("entries")[0]["parent_turn"].alias("replies_to"),
        col("entries.m").alias("messages"),
        array_join(formatted_messages, "").alias("transcript"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and return their unquoted text, passages and ``place`` sort key."""
    ship_package(messages.sparkSession)

    @arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [parse_message(text) for text in texts.to_pylist()],
                _PARSED_MESSAGE_TYPE,
            )

    raw_text = make_valid_utf8(null_to_empty("text")).alias("raw")
    deduped = messages.select(
        "conv_id", col("turn").cast("long"), "role", raw_text
    ).distinct()
    with_ids = deduped.withColumn("message_id", monotonically_increasing_id())
    rank = coalesce("turn", lit(MAX_LONG))
    tiebreak = xxhash64(isnull("role"), "role", "raw")
    sort_key = struct(rank.alias("rank"), tiebreak.alias("tie"), "message_id", "turn")
    parsed = with_ids.withColumns({"place": sort_key, "parsed": parse("raw")})
    return parsed.select("message_id", "conv_id", "turn", "role", "place", "parsed.*")


def _find_most_quoted(parsed: DataFrame) -> DataFrame:
    """Map each ``message_id`` to the sort key of its best-matching ``quoted`` message, if any."""
    passages = parsed.select("conv_id", "place", inline("passages"))
    passages = passages.withColumn("passage", struct("conv_id", "hash"))
    originals = (
        passages.where("level = 0")
        .groupBy("passage")
        .agg(F.min("place").alias("quoted"))
    )
    matches = with_lookup(
        passages.where("level > 0"), originals, ["passage"], spread_by="place"
    )
    candidates = matches.where("quoted < place").groupBy(
        "place.message_id", "level", "quoted"
    )
    ranking_key = struct(-col("level"), "n_chars", "quoted")
    return (
        candidates.agg(F.sum("length").alias("n_chars"))
        .groupBy("message_id")
        .agg(max_by("quoted", ranking_key).alias("quoted"))
    )


def _find_previous_turn(parsed: DataFrame) -> DataFrame:
    """Map each ``turn_key`` to ``before``, the sort key of the previous turn's last message."""
    turns = _with_previous_turn(parsed.dropna(subset="turn"), _BLOCK_BITS)
    return turns.select(struct("conv_id", "turn").alias("turn_key"), "before")


def _with_previous_turn(df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
    """Return each distinct ``conv_id, turn`` with ``before``, the previous turn's max ``place``."""
    turns = df.groupBy("conv_id", "turn").agg(F.max("place").alias("place"))
    if not block_bits:
        turn_window = Window.partitionBy("conv_id").orderBy("turn")
        return turns.withColumn("before", lag("place").over(turn_window))
    block_id = shiftright("turn", block_bits[0]).alias("turn")
    blocks = _with_previous_turn(
        turns.select("conv_id", block_id, "place"), block_bits[1:]
    )
    blocks = blocks.selectExpr("struct(conv_id, turn) AS block", "before AS carried")
    turns = turns.withColumn("block", struct("conv_id", block_id)).join(blocks, "block")
    prev_in_block = lag("place").over(Window.partitionBy("block").orderBy("turn"))
    return turns.withColumn("before", coalesce(prev_in_block, "carried"))


def _compute_thread_positions(replies: DataFrame) -> DataFrame:
    """Return each ``message_id`` with its ``position`` and its thread's ``head, first_turn``.

    Pointer jumping doubles the distance covered per pass, so n messages take log2(n) passes.
    """
    siblings = with_group_aggregates(
        replies.withColumn("family", coalesce("parent", -1 - col("message_id"))),
        ["family"],
        F.min("place").alias("eldest"),
        spread_by="message_id",
    )
    is_thread_head = "(parent IS NULL OR place != eldest)"
    pointers = siblings.selectExpr(
        "message_id",
        f"if({is_thread_head}, message_id, parent) AS head",
        f"if({is_thread_head}, 0L, 1L) AS position",
        "turn AS first_turn",
        f"{is_thread_head} AS done",
    )
    while (
        pending := (pointers := stage(pointers, "thread-hops")).where("NOT done")
    ).count():
        edges = pending.selectExpr(
            "message_id AS start", "head AS message_id", "position AS gone"
        )
        updated_pointers = edges.join(pointers, "message_id").selectExpr(
            "start", "head", "gone + position", "first_turn", "done"
        )
        pointers = pointers.where("done").union(updated_pointers)
    return pointers
