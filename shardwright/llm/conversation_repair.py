"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Defect detection and edits use SQL functions. Only two characters per turn are passed to the
:mod:`edit lattice <shardwright.llm.edit_lattice>` search, and the text is shuffled once.

Very long conversations are split into parts. Each part is first searched for every possible pair of
start and end role states. A pass over these few costs selects the boundary states, and the parts
are then repaired in parallel. The result is identical to a single search over the whole conversation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lag,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shardwright.llm import edit_lattice as lattice
from shardwright.llm.batches import prepare_python_workers, text_or_empty
from shardwright.llm.edit_lattice import EditCosts, find_min_cost_repair
from shardwright.llm.skew import skew_join
from shardwright.operators.joins import lookup_join
from shardwright.operators.numbering import (
    number_rows,
    require_positive,
    integer_divide,
)
from shardwright.scratch import materialize, materialize_measured
from shardwright.session import task_count

_WHITESPACE = " \t\n\v\f\r"
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_DEFECT_FLAGS = {
    "blank": lattice.BLANK,
    "duplicate": lattice.DUPLICATE,
    "truncated": lattice.TRUNCATED,
}
_STEP_TYPE = pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "end", "cost", "n_turns"], pa.int64()))
)
# Columns that locate a part within its conversation, with defaults for an unsplit conversation.
_SINGLE_PART_DEFAULTS = {
    "part": 0,
    "n_parts": 1,
    "first_turn": 0,
    "start": lattice.OPENING,
    "end": None,
}


@dataclass(frozen=True)
class RepairedConversations:
    """Repair result. ``parts`` has one row per ``conv_id`` and ``part``, with ``n_parts`` and the new ``turns``."""

    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``.

        ``edit`` is K for a kept row, R for a reassigned role and I for an inserted row, which has
        empty text. ``source_turn`` is the row's original turn number.
        """
        exploded_df = self.parts.select("conv_id", "first_turn", posexplode("turns"))
        return exploded_df.selectExpr("conv_id", "first_turn + pos AS turn", "col.*")

    def report(self) -> DataFrame:
        """Return the defect counts, repair ``cost`` and ``audit`` string for each ``conv_id``.

        ``gaps`` counts missing turn numbers between the minimum and maximum (null on 64-bit
        overflow). ``blank``, ``duplicate`` and ``truncated`` count rows with that defect, and
        ``illegal`` counts invalid role transitions between adjacent rows. The audit string has one
        letter per edit, in order, with D for a deleted row.
        """
        part_window = Window.partitionBy("conv_id").orderBy("part")
        initials = concat_ws(
            "", lag(right("initials", lit(1))).over(part_window), "initials"
        )
        shares_boundary_turn = col("lowest") == lag("highest").over(part_window)
        boundary_adjusted_cols = {
            "illegal": length(initials)
            - 1
            - regexp_count(initials, lit(_VALID_ROLE_PAIR_PATTERN)),
            "n_numbers": col("n_numbers")
            - shares_boundary_turn.eqNullSafe(True).cast("int"),
        }
        n_missing = (
            F.max("highest").cast("decimal(20, 0)")
            - F.min("lowest")
            + 1
            - F.sum("n_numbers")
        )
        audits = sort_array(collect_list(struct("part", "audit")))["audit"]
        return (
            self.parts.withColumns(boundary_adjusted_cols)
            .groupBy("conv_id")
            .agg(
                coalesce(n_missing, lit(0)).try_cast("long").alias("gaps"),
                *(
                    F.sum(name).alias(name)
                    for name in (*_DEFECT_FLAGS, "illegal", "cost")
                ),
                array_join(audits, "").alias("audit"),
            )
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), turns_per_part: int = 1000
) -> RepairedConversations:
    """Edit rows of ``conv_id``, ``turn``, ``role`` and ``text`` into well-formed conversations.

    Roles are identified by their first letter. A well-formed conversation is either empty or has an
    optional system turn followed by user/assistant pairs. A row can be kept, reassigned to the
    expected role or deleted, and an empty turn can be inserted. The minimum-cost edit sequence is
    chosen, with ties broken by the smallest audit string in ASCII order.

    Only the first matching defect applies to a row. It is *blank* if it contains only ASCII
    whitespace and a *duplicate* if its role and text occurred earlier; both are always deleted. It
    is *truncated* unless it ends in a period, exclamation mark or question mark.

    Rows are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated
    as empty, and a repeated row is a duplicate. Rows with a null ``conv_id`` are dropped, other
    columns are ignored, long texts are never shortened, and empty input produces no rows.
    ``turns_per_part`` limits how much a task holds in memory and does not affect the repair.
    """
    require_positive(turns_per_part=turns_per_part)
    id_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    turns_df = prepare_python_workers(turns).select(
        *id_cols, text_or_empty("role"), text_or_empty()
    )
    assigned_df = _assign_parts(
        turns_df.dropna(subset="conv_id"), costs, turns_per_part
    )
    parts = _diagnose_parts(
        assigned_df, [name for name in _SINGLE_PART_DEFAULTS if name != "part"]
    )

    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def find_repairs(*columns: pa.Array) -> pa.Array:
        inputs = list(zip(*(column.to_pylist() for column in columns)))
        repairs = {
            args: find_min_cost_repair(args[0], costs, *args[1:])
            for args in set(inputs)
        }
        return pa.array([repairs[args] for args in inputs], _REPAIR_TYPE)

    def apply_step(step: Column) -> Column:
        row = get("rows", step["row"])
        return struct(
            coalesce(step["role"], row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
            row["turn"].alias("source_turn"),
        )

    repaired_df = parts.withColumn(
        "repair", find_repairs("shapes", "start", "end")
    ).select(
        "conv_id",
        "part",
        "n_parts",
        "first_turn",
        transform("repair.steps", apply_step).alias("turns"),
        "repair.cost",
        "repair.audit",
        "initials",
        *(
            regexp_count("shapes", lit(flag)).alias(name)
            for name, flag in _DEFECT_FLAGS.items()
        ),
        array_min("rows.turn").alias("lowest"),
        array_max("rows.turn").alias("highest"),
        size(array_distinct(array_compact("rows.turn"))).alias("n_numbers"),
    )
    return RepairedConversations(materialize(repaired_df))


def _diagnose_parts(assigned_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Aggregate to one row per part, with its sorted ``rows``, role ``initials`` and ``shapes``."""

    def get_role_initial(row: Column) -> Column:
        letter = left(row["role"], lit(1))
        return when(letter.isin(*"sua"), letter).otherwise("?")

    def encode_shape(row: Column, index: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(_WHITESPACE)), lit(1))
        is_duplicate = array_position("messages", get("messages", index)) <= index
        defect = (
            when(last_char == "", lattice.BLANK)
            .when(row["is_in_earlier_part"] | is_duplicate, lattice.DUPLICATE)
            .when(last_char.isin(*".!?"), lattice.SOUND)
            .otherwise(lattice.TRUNCATED)
        )
        return concat(get_role_initial(row), defect)

    sorted_rows = sort_array(
        collect_list(struct("turn", "role", "text", "is_in_earlier_part"))
    )
    return (
        assigned_df.withColumn("key", struct("conv_id", "part"))
        .repartition(task_count(assigned_df.sparkSession), "key")
        .groupBy("key", *passthrough_cols)
        .agg(sorted_rows.alias("rows"))
        .select(
            "key.*",
            *passthrough_cols,
            "rows",
            arrays_zip("rows.role", "rows.text").alias("messages"),
        )
        .withColumn("initials", array_join(transform("rows", get_role_initial), ""))
        .withColumn("shapes", array_join(transform("rows", encode_shape), ""))
    )


def _assign_parts(
    turns_df: DataFrame, costs: EditCosts, turns_per_part: int
) -> DataFrame:
    """Assign each row to a part and add the ``is_in_earlier_part`` duplicate flag."""
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = turn_counts_df.where(col("count") > turns_per_part).select("conv_id")
    long_ids_df, n_long = materialize_measured(long_ids_df, count("*"))
    default_cols = {
        name: lit(value).cast("long") for name, value in _SINGLE_PART_DEFAULTS.items()
    }
    single_part_df = turns_df.withColumns(
        default_cols | {"is_in_earlier_part": lit(False)}
    )
    if not n_long:
        return single_part_df

    split_df = _split_into_parts(
        lookup_join(turns_df, long_ids_df, ["conv_id"], "semi"), turns_per_part
    )
    output_schema = ", ".join(
        f"{name} long" for name in ("conv_id", *_SINGLE_PART_DEFAULTS)
    )
    transitions_df = _compute_part_transitions(
        materialize(_diagnose_parts(split_df, []).select("conv_id", "part", "shapes")),
        costs,
    )
    states_df = transitions_df.groupBy("conv_id").applyInArrow(
        _choose_boundary_states, output_schema
    )
    multi_part_df = split_df.join(states_df.hint("shuffle_hash"), ["conv_id", "part"])
    return lookup_join(single_part_df, long_ids_df, ["conv_id"], "anti").unionByName(
        multi_part_df
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts and flag messages seen in an earlier part, compared by SHA-256."""
    numbered_df = number_rows(
        turns_df, "position", ["turn", "role", "text"], ["conv_id"]
    )
    message = concat_ws(" ", "conv_id", length("role"), "role", "text")
    split_df = numbered_df.withColumns(
        {
            "part": integer_divide("position", turns_per_part),
            "key": unhex(sha2(message, 256)),
        }
    )
    part_keys_df = materialize(split_df.select("conv_id", "part", "key").distinct())
    first_parts_df = part_keys_df.groupBy("key").agg(F.min("part").alias("first_part"))
    duplicates_df = skew_join(part_keys_df, first_parts_df, "key").where(
        "part > first_part"
    )
    seen_keys_df = duplicates_df.groupBy("conv_id", "part").agg(
        collect_list("key").alias("known")
    )
    is_seen = array_contains("known", col("key")).eqNullSafe(True)
    joined_df = split_df.join(
        seen_keys_df.hint("shuffle_hash"), ["conv_id", "part"], "left"
    )
    return materialize(
        joined_df.select(*turns_df.columns, "part", is_seen.alias("is_in_earlier_part"))
    )


def _compute_part_transitions(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's minimum-cost state transitions (``ways``), sorted by audit string.

    The first part almost always guarantees that a user turn has been reached, which leaves only two
    possible states at each boundary.
    """

    def compute_transitions(shapes: str, *part_flags: bool) -> list[tuple]:
        transitions = [
            (repair.audit, (start, end, repair.cost, len(repair.steps)))
            for start, end in lattice.get_boundary_state_pairs(*part_flags)
            if (repair := find_min_cost_repair(shapes, costs, start, end))
        ]
        return [transition for _, transition in sorted(transitions, key=itemgetter(0))]

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def find_transitions(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_transitions, *(column.to_pylist() for column in columns)),
            _TRANSITIONS_TYPE,
        )

    @arrow_udf("boolean")
    def reaches_user_turn(first_part_shapes: pa.Array) -> pa.Array:
        return pa.array(
            [
                lattice.always_reaches_user_turn(shapes, costs)
                for shapes in first_part_shapes.to_pylist()
            ]
        )

    summary_df = parts.groupBy("conv_id").agg(
        F.max("part").alias("last_part"),
        reaches_user_turn(min_by("shapes", "part")).alias("is_under_way"),
    )
    joined_df = lookup_join(parts, materialize(summary_df), ["conv_id"], "inner")
    repartitioned_df = joined_df.repartition(
        task_count(parts.sparkSession), "conv_id", "part"
    )
    part_flags = expr("part = 0"), expr("part = last_part"), "is_under_way"
    return repartitioned_df.select(
        "conv_id", "part", find_transitions("shapes", *part_flags).alias("ways")
    )


def _choose_boundary_states(parts: pa.Table) -> pa.Table:
    """Select one conversation's boundary states by minimum cost, breaking ties by audit string.

    No audit string of a part is a prefix of another, because each ends on the part's last row. The
    smallest overall audit string can therefore be built greedily: for each part, take the smallest
    one that still achieves the minimum total cost.
    """
    parts = parts.sort_by("part")
    remaining_costs = [{None: 0}]
    for part in reversed(range(len(parts))):
        end_costs, start_costs = remaining_costs[-1], dict.fromkeys(
            lattice.STATES, math.inf
        )
        for start, end, cost, _ in map(dict.values, parts["ways"][part].as_py()):
            start_costs[start] = min(
                start_costs[start], cost + end_costs.get(end, math.inf)
            )
        remaining_costs.append(start_costs)

    state, first_turn, output_rows = lattice.OPENING, 0, []
    for part, transitions in enumerate(parts["ways"]):
        min_cost, end_costs = remaining_costs.pop()[state], remaining_costs[-1]
        end, n_turns = next(
            (end, n_turns)
            for start, end, cost, n_turns in map(dict.values, transitions.as_py())
            if start == state and cost + end_costs.get(end, math.inf) == min_cost
        )
        output_rows.append((part, len(parts), first_turn, state, end))
        state, first_turn = end, first_turn + n_turns
    columns = [pa.array(values, pa.int64()) for values in zip(*output_rows)]
    return pa.table([parts["conv_id"], *columns], ["conv_id", *_SINGLE_PART_DEFAULTS])
