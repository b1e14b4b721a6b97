"""Render conversations as training text with a loss mask, and parse that text back into conversations."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.llm.batches import add_columns_in_batches, sanitize_text
from jobaugur.llm.chat_template import ChatTemplate, Turn
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.ordered import with_row_number

DEFAULT_TEMPLATE = ChatTemplate()
TURNS_PER_PART = 1_024

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, validating each output with a round-trip parse.

    Returns one row per ``conv_id`` and ``part``, with ``n_turns``, the rendered ``text``, and ``loss_spans``: the code
    point offsets (``start``, ``end``) of content from ``loss_roles``. Parts are numbered from 0. Conversations with
    more than ``turns_per_part`` turns are split into multiple parts so they do not have to fit in a single task.

    A null text or role is treated as empty, and texts are never truncated. Rows with a null ``turn`` sort last, ties
    are broken by role and then text, and duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input gives empty output. Other columns are ignored.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    parts_df = (
        _assign_parts(sanitized_df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )

    def render_batch(batch: pa.Array) -> list:
        results = []
        for conversation in batch.to_pylist():
            text, parsed_turns = template.render(
                [Turn(row["role"], row["text"]) for row in conversation]
            )
            loss_spans = [
                (start, end)
                for turn, start, end in parsed_turns
                if turn.role in loss_roles
            ]
            results.append((len(parsed_turns), text, loss_spans))
        return list(zip(*results, strict=True))

    output_ddl = (
        "n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
    )
    return add_columns_in_batches(
        parts_df, F.col("turns"), render_batch, output_ddl
    ).drop("turns")


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse ``text`` and ``loss_spans``, adding unescaped ``turns`` (``role``, ``text``) and ``loss_texts`` columns.

    Null and empty texts produce no turns; any other text that does not match the template raises an error. Null spans
    and spans with a null offset are skipped. Existing columns with the same names are replaced; all others are kept.
    """

    def parse_batch(batch: pa.Array) -> list:
        turns, loss_texts = [], []
        for row in batch.to_pylist():
            text, spans = row["text"], [
                span
                for span in row["loss_spans"] or []
                if span and None not in span.values()
            ]
            turns.append(
                [parsed.turn for parsed in template.parse(text)] if text else []
            )
            loss_texts.append(
                [template.unescape(text[span["start"] : span["end"]]) for span in spans]
            )
        return [turns, loss_texts]

    output_ddl = (
        "turns array<struct<role: string, text: string>>, loss_texts array<string>"
    )
    return add_columns_in_batches(
        formatted_df,
        F.struct(sanitize_text().alias("text"), "loss_spans"),
        parse_batch,
        output_ddl,
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` column. Only long conversations need row numbering, which is distributed across tasks."""
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_conversations = SkewAwareLookup(
        turn_counts_df.filter(F.col("count") > turns_per_part).select("conv_id"),
        ["conv_id"],
    )
    if long_conversations.table.isEmpty():
        return turns_df.withColumn("part", F.lit(0).cast("long"))
    numbered_df = with_row_number(
        long_conversations.matching(turns_df), ["conv_id"], _TURN_ORDER, "position"
    )
    split_df = numbered_df.withColumn(
        "part", F.floor((F.col("position") - 1) / turns_per_part)
    ).drop("position")
    return split_df.unionByName(
        long_conversations.not_matching(turns_df).withColumn("part", F.lit(0))
    )
