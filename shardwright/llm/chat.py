"""Deduplicate chat logs and render them as training text, using only DataFrame functions.

Services often log a conversation again after every reply, so most logged conversations are just a
prefix of a longer one. Each turn is hashed together with its position, and a running sum of those
hashes identifies every prefix. Anti-joining full conversations against all proper prefixes leaves
the maximal conversations, and only these are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shardwright.llm.batches import text_or_empty
from shardwright.llm.skew import skew_join
from shardwright.operators.joins import fits_broadcast
from shardwright.operators.numbering import (
    require_positive,
    add_running_totals,
    integer_divide,
)
from shardwright.scratch import materialize

# Two independent 64-bit hashes make a collision unlikely even among trillions of prefixes.
_HASH_COLUMNS = ("hash_a", "hash_b")
_CONTENT_KEY_COLUMNS = ("n_turns", *_HASH_COLUMNS)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as ``opening + role + separator + text + closing + gap``.

    Defaults to ChatML. The text and closing marker of ``trained_role`` turns are the training
    targets.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"


def find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Find the conversations that are not a prefix of a longer one.

    Returns ``conv_id``, ``n_turns`` and ``n_copies``. Identical conversations are deduplicated to
    the smallest ``conv_id`` and counted in ``n_copies``. See :func:`format_chats` for how nulls and
    duplicate rows are handled.
    """
    return _select_maximal_conversations(_build_hashed_turns(turns_df, lit(0)))


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, the conversation's ``n_turns`` and ``n_copies``, the rendered
    ``text``, and ``trained_spans`` within that text (code point offsets, end exclusive). To bound
    per-task memory, conversations are split into one row per ``turns_per_part`` turns; nearly all
    fit in one row. Each row is ``part`` (zero-based) of ``n_parts``, and its text starts at
    ``text_offset`` in the full transcript.

    Turn numbers are used only for ordering. A null role defaults to ``unknown`` and null text to an
    empty string. Rows with a null ``conv_id`` are dropped, and rows with a null ``turn`` sort last.
    Duplicate rows are removed, while distinct rows with the same turn number are all kept and
    ordered by hash. Template markers inside a role or text are escaped by inserting a space, so a
    message cannot inject a fake turn. Long texts are never truncated, other columns are ignored,
    and empty input yields empty output.
    """
    require_positive(turns_per_part=turns_per_part)
    role, text = (_sanitize_text(col(name), template) for name in ("role", "text"))
    header = concat(lit(template.opening), role, lit(template.separator))
    rendered = concat(header, text, lit(template.closing + template.gap))

    part = integer_divide("position", turns_per_part)
    hashed_df = _build_hashed_turns(turns_df, F.length(rendered)).withColumn(
        "part", part
    )
    part_starts_df = hashed_df.where(col("position") % turns_per_part == 0)
    maximal_parts_df = skew_join(
        part_starts_df.select("conv_id", "part", "text_offset"),
        _select_maximal_conversations(hashed_df),
        "conv_id",
    )
    maximal_turns_df = _assign_parts(_normalize_turns(turns_df), hashed_df).join(
        maximal_parts_df.hint("shuffle_hash"), ["conv_id", "part"]
    )

    part_window = Window.partitionBy("conv_id", "part").orderBy(*_turn_sort_keys())
    end_offset = F.sum(F.length(rendered)).over(part_window)
    spans_df = maximal_turns_df.distinct().withColumns(
        {
            "start": end_offset - F.length(rendered) + F.length(header),
            "end": end_offset - len(template.gap),
        }
    )
    trained_span = when(col("role") == template.trained_role, struct("start", "end"))
    sorted_turns = sort_array(
        collect_list(struct("start", "end", rendered.alias("text")))
    )
    return spans_df.groupBy("conv_id", "part").agg(
        (integer_divide(F.max("n_turns") - 1, turns_per_part) + 1).alias("n_parts"),
        *(F.max(name).alias(name) for name in ("n_turns", "n_copies", "text_offset")),
        array_join(sorted_turns["text"], "").alias("text"),
        sort_array(collect_list(trained_span)).alias("trained_spans"),
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = text_or_empty()
    return turns_df.where(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text,
        *(
            xxhash64(lit(hash_col), role, text).alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
    )


def _turn_sort_keys() -> list[Column | str]:
    return [asc_nulls_last("turn"), *_HASH_COLUMNS]


def _build_hashed_turns(turns_df: DataFrame, length: Column) -> DataFrame:
    """Return the distinct turns without their text, each with its ``position`` in the conversation.

    ``text_offset`` is the total ``length`` of the preceding turns. ``stretch`` is the range
    partition ID. Range partitioning splits a very large conversation across tasks regardless of how
    its turns are numbered.
    """
    distinct_df = (
        _normalize_turns(turns_df)
        .withColumn("length", length)
        .drop("role", "text")
        .distinct()
    )
    partitioned_df = distinct_df.repartitionByRange("conv_id", *_turn_sort_keys())
    materialized_df = materialize(
        partitioned_df.withColumn("stretch", spark_partition_id())
    )
    increments = {"position": lit(1), "text_offset": col("length")}
    return materialize(
        add_running_totals(
            materialized_df, increments, _turn_sort_keys(), ["conv_id"], col("stretch")
        )
    )


def _assign_parts(turns_df: DataFrame, hashed_df: DataFrame) -> DataFrame:
    """Add each turn's ``part``.

    Usually few turns fall beyond part 0, so they can be broadcast to avoid shuffling the text.
    """
    join_key = struct("conv_id", "turn", *_HASH_COLUMNS).alias("identity")
    later_parts_df = hashed_df.where("part > 0").select(join_key, "part")
    later_parts_df = (
        broadcast(later_parts_df)
        if fits_broadcast(later_parts_df)
        else later_parts_df.hint("merge")
    )
    joined_df = turns_df.select("*", join_key).join(later_parts_df, "identity", "left")
    return joined_df.drop("identity").fillna({"part": 0})


def _select_maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    turn_hashes = {
        hash_col: xxhash64("position", hash_col).cast("decimal(28, 0)")
        for hash_col in _HASH_COLUMNS
    }
    increments = {
        f"{hash_col}_before": turn_hash for hash_col, turn_hash in turn_hashes.items()
    }
    prefixes_df = (
        add_running_totals(
            hashed_df, increments, ["position"], ["conv_id"], col("stretch")
        )
        .where("position > 0")
        .select("position", *increments)
        .toDF(*_CONTENT_KEY_COLUMNS)
        .distinct()
    )
    return (
        hashed_df.groupBy("conv_id")
        .agg(
            count("*").alias("n_turns"),
            *(
                F.sum(turn_hashes[hash_col]).alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
        .groupBy(*_CONTENT_KEY_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(prefixes_df, list(_CONTENT_KEY_COLUMNS), "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _sanitize_text(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening.strip(), template.closing.strip()):
        if len(marker) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text
