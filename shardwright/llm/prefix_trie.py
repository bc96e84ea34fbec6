"""Build a trie of conversation prefixes using only ROLLUP and SQL functions.

Each conversation's turn ids are pivoted into positional columns. A ROLLUP over those columns groups
by every prefix at once, and ``grouping_id`` gives the prefix length. Longer conversations continue
in additional blocks of columns, each keyed by the node where the previous block ended. Node ids are
derived from a running sum of block hashes, so blocks are independent and one pass covers any depth.

Subtree aggregates need no recursion either. Each node is attributed to its smallest ``conv_id``,
and a second ROLLUP sums the contributions of the conversations that share each prefix. Only shared
nodes need these sums, because the subtree of any other node is a linear chain. Texts are not
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_entries,
    md5,
    size,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shardwright.llm.batches import text_or_empty
from shardwright.llm.skew import skew_join
from shardwright.operators.joins import lookup_join, total_bytes
from shardwright.operators.numbering import (
    number_rows,
    require_positive,
    add_running_totals,
    integer_divide,
)
from shardwright.scratch import materialize, materialize_measured

# Conversations with more turns than this are split across tasks for numbering.
TURNS_PER_TASK = 1000

# Two independent 64-bit hashes make a collision unlikely even among trillions of nodes.
_HASH_COLUMNS = ("hash_a", "hash_b")
_MAX_BLOCK_TURNS = 32


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node represents a prefix of one or more conversations.

    Attributes:
        nodes: ``node_id``, ``parent_id`` (null for the root), ``depth``, the ``turn_id`` of the
            node's last turn, the smallest ``conv_id`` with this prefix and with the parent's
            (``parent_conv_id``), ``n_convs`` and ``n_children``. For the subtree rooted at the
            node, ``n_leaves`` counts the leaves, and ``saved_chars`` counts the code points saved
            by storing or computing each node only once.
        ends: Each ``conv_id`` with the ``node_id`` at which it ends.
        turns: The input rows with ``turn_id`` added.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return ``nodes`` with each last turn's ``role`` and ``text`` (null for the root)."""
        messages = self.turns.select("conv_id", "turn_id", "role", "text").distinct()
        return self.nodes.join(messages, ["conv_id", "turn_id"], "left")


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 8
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Two turns are equal if their roles and texts match. ``conversations`` can optionally list each
    ``conv_id``, so that conversations with no turns are counted at the root. ``block_turns`` is the
    number of positional columns and does not affect the trie's structure or statistics.

    Rows are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, and a duplicate row counts as an additional turn. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and long texts are not truncated. With no
    conversations, the trie has no nodes, not even a root.
    """
    require_positive(block_turns=block_turns)
    if block_turns > _MAX_BLOCK_TURNS:
        raise ValueError(f"block_turns must be at most {_MAX_BLOCK_TURNS}")
    columns = [f"turn_{i}" for i in range(block_turns)]
    hashes = (xxhash64(lit(name), "role", "text").alias(name) for name in _HASH_COLUMNS)
    turns = (
        turns.select("conv_id", "turn", text_or_empty("role"), text_or_empty())
        .dropna(subset="conv_id")
        .withColumn(
            "turn_id", struct(*hashes, length("text").cast("long").alias("chars"))
        )
    )
    outliers, outlier_bytes = _find_long_or_tied_conversations(turns)
    regular_turns = lookup_join(
        _compute_turn_ids(turns, conversations),
        outliers,
        ["conv_id"],
        "anti",
        outlier_bytes,
    )
    blocks = _add_prefix_keys(_blocks(_add_positions(regular_turns), columns), columns)
    if outlier_bytes:
        numbered = _add_positions_chunked(
            lookup_join(turns, outliers, ["conv_id"], "inner", outlier_bytes)
        )
        outlier_blocks = materialize(_blocks(numbered, columns))
        chunk = floor(sqrt("block"))
        blocks = blocks.union(_add_prefix_keys(outlier_blocks, columns, chunk))
    blocks = materialize(blocks)

    path = array_compact(array(*columns))
    last_blocks = blocks.where((col("prior.block") + 1) * block_turns >= col("n_turns"))
    ends = last_blocks.select(
        "conv_id", _compute_node_id(path), _sum_chars_from_root(path).alias("chars")
    )
    nodes = _build_nodes(blocks, columns)
    block_counts = outliers.select("conv_id", integer_divide("n_turns", block_turns))
    contributions = skew_join(
        blocks,
        _compute_conversation_contributions(nodes, ends),
        "conv_id",
        block_counts,
    )
    nodes_with_stats = _fill_node_stats(
        nodes, _compute_shared_node_stats(contributions, columns, nodes)
    )
    return PrefixTrie(nodes_with_stats, ends.drop("chars"), turns)


def _find_long_or_tied_conversations(turns: DataFrame) -> tuple[DataFrame, int]:
    """Find conversations that are long or have duplicate turn numbers.

    Returns a DataFrame of ``conv_id`` and ``n_turns``, and its size in bytes.
    """
    turn_counts = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), count_distinct(struct("turn")).alias("n_numbers")
    )
    outliers = turn_counts.where(f"n_turns > least(n_numbers, {TURNS_PER_TASK})").drop(
        "n_numbers"
    )
    return materialize_measured(outliers, total_bytes(outliers))


def _compute_turn_ids(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the turns without text, plus a row with a null ``turn_id`` per listed conversation."""
    turn_ids = turns.select("conv_id", "turn", "turn_id")
    if conversations is None:
        return turn_ids
    conv_ids = conversations.select("conv_id").dropna().distinct()
    return turn_ids.unionByName(conv_ids, allowMissingColumns=True)


def _add_positions(turn_ids: DataFrame) -> DataFrame:
    """Add ``position`` and ``n_turns``. The shuffle is reused to build blocks and prefix keys."""
    window = Window.partitionBy("conv_id").orderBy("turn", isnotnull("turn_id"))
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    count = F.count("turn_id")
    return turn_ids.withColumns(
        {"position": count.over(preceding), "n_turns": count.over(all_rows)}
    )


def _add_positions_chunked(turns: DataFrame) -> DataFrame:
    """Return each ``turn_id`` with its ``position``. Texts are sorted only to break ties."""
    turn_key = xxhash64("conv_id", "turn").alias("slot")
    tied_keys = turns.groupBy(turn_key).count().where("count > 1")
    tied_keys, size_bytes = materialize_measured(tied_keys, total_bytes(tied_keys))
    flagged = lookup_join(
        turns.select("*", turn_key), tied_keys, ["slot"], "left", size_bytes
    )
    tiebreaker = when(isnotnull("count"), struct("role", "text")).alias("tie")
    projected = flagged.select("conv_id", "n_turns", "turn", tiebreaker, "turn_id")
    return number_rows(materialize(projected), "position", ["turn", "tie"], ["conv_id"])


def _blocks(numbered_turns: DataFrame, columns: list[str]) -> DataFrame:
    """Pivot turn ids into ``columns``, one null-padded row per ``conv_id`` and ``block``."""
    offset = (col("position") % len(columns)).cast("int")
    block = integer_divide("position", len(columns)).alias("block")
    entry = when(isnotnull("turn_id"), struct(offset, "turn_id"))
    ids_by_offset = map_from_entries(collect_list(entry)).alias("by_place")
    pivoted_columns = (col("by_place")[i].alias(name) for i, name in enumerate(columns))
    grouped = numbered_turns.groupBy("conv_id", "n_turns", block).agg(ids_by_offset)
    return grouped.select("conv_id", "n_turns", "block", *pivoted_columns)


def _add_prefix_keys(
    blocks: DataFrame, columns: list[str], chunk: Column | None = None
) -> DataFrame:
    """Add ``prior``: the block number, and the hash and character totals of all preceding blocks.

    Without a ``chunk`` expression to partition by, each conversation is summed in a single task.
    """
    path = array_compact(array(*columns))
    block = col("block")
    terms = {name: _block_hash_term(name, block, path) for name in _HASH_COLUMNS} | {
        "chars": _sum_path_chars(path)
    }
    totals = add_running_totals(blocks, terms, ["block"], ["conv_id"], chunk)
    return totals.select(
        "conv_id", "n_turns", struct(block, *terms).alias("prior"), *columns
    )


def _block_hash_term(salt: str, block: Column, path: Column) -> Column:
    block_hash = when(size(path) > 0, xxhash64(lit(salt), block, path))
    return block_hash.otherwise(0).cast("decimal(28, 0)")


def _sum_path_chars(path: Column) -> Column:
    return aggregate(
        path["chars"], lit(0).cast("long"), lambda total, chars: total + chars
    )


def _compute_node_id(path: Column) -> Column:
    """Return the id of the node reached by following ``path`` (turn ids) from ``prior``."""
    prior = col("prior")
    sums = (
        prior[name] + _block_hash_term(name, prior["block"], path)
        for name in _HASH_COLUMNS
    )
    return unhex(md5(concat_ws(" ", *sums))).alias("node_id")


def _sum_chars_from_root(path: Column) -> Column:
    """Return the character count from the root through ``prior`` to the end of ``path``."""
    return col("prior.chars") + _sum_path_chars(path)


def _aggregate_by_prefix(
    blocks: DataFrame, columns: list[str], aggregates: str
) -> DataFrame:
    """Return one row per node with ``prior``, the ``path`` from it, ``depth`` and ``aggregates``.

    The smallest ``conv_id`` and ``n_convs`` are always included. Groups that end in a null column
    are not nodes and are dropped, and the empty path is kept only for the root.
    """
    column_list = ", ".join(columns)
    return blocks.sparkSession.sql(
        f"""
        SELECT * EXCEPT (cells, n_grouped), slice(cells, 1, n_grouped) AS path,
               prior.block * {len(columns)} + n_grouped AS depth
        FROM (SELECT prior, array({column_list}) AS cells, {aggregates},
                     min(conv_id) AS conv_id, count(*) AS n_convs,
                     {len(columns)} - bit_count(grouping_id()) AS n_grouped
              FROM {{blocks}}
              GROUP BY prior, ROLLUP({column_list}))
        WHERE if(n_grouped = 0, prior.block = 0, get(cells, n_grouped - 1) IS NOT NULL)
        """,
        blocks=blocks,
    )


def _build_nodes(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """Build the node table. ``is_leaf`` is true if no conversation continues past the node."""
    return materialize(
        _aggregate_by_prefix(blocks, columns, "max(n_turns) AS longest").select(
            _compute_node_id(col("path")),
            when(col("depth") > 0, _compute_node_id(_parent_path())).alias("parent_id"),
            "depth",
            try_element_at("path", lit(-1)).alias("turn_id"),
            "conv_id",
            "n_convs",
            expr("longest = depth AS is_leaf"),
        )
    )


def _parent_path() -> Column:
    return F.slice("path", 1, greatest(size("path") - 1, lit(0)))


def _compute_conversation_contributions(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Count each ``conv_id``'s attributed ``leaves`` and duplicate characters (``repeats``).

    Nodes are attributed to their smallest ``conv_id``. A conversation owns every node on its path
    from some depth onward, and the characters before that depth are duplicates.
    """
    owned_nodes = nodes.selectExpr("conv_id", "-turn_id.chars AS chars", "is_leaf")
    combined = owned_nodes.unionByName(
        ends.select("conv_id", "chars"), allowMissingColumns=True
    )
    return combined.groupBy("conv_id").agg(
        F.sum("chars").alias("repeats"), count_if("is_leaf").alias("leaves")
    )


def _compute_shared_node_stats(
    contributions: DataFrame, columns: list[str], nodes: DataFrame
) -> DataFrame:
    """Compute ``n_children``, ``n_leaves`` and ``saved_chars`` for nodes with ``n_convs > 1``.

    Within a node's subtree, every conversation except the smallest ``conv_id`` saves its duplicate
    characters minus those above the node. The smallest ``conv_id`` also has the fewest duplicates.
    """
    aggregates = "sum(leaves) AS n_leaves, sum(repeats) - min(repeats) AS repeats"
    saved_chars = col("repeats") - (col("n_convs") - 1) * _sum_chars_from_root(
        _parent_path()
    )
    child_counts = nodes.groupBy(col("parent_id").alias("node_id")).count()
    return materialize(
        _aggregate_by_prefix(contributions, columns, aggregates)
        .where("n_convs > 1")
        .select(
            _compute_node_id(col("path")),
            "conv_id",
            "n_leaves",
            saved_chars.alias("saved_chars"),
        )
        .join(child_counts, "node_id", "left")
        .withColumn("n_children", zeroifnull("count"))
        .drop("count")
    )


def _fill_node_stats(nodes: DataFrame, shared_stats: DataFrame) -> DataFrame:
    """Add statistics to all nodes. Single-conversation nodes get the values for a linear chain."""
    parents = shared_stats.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    with_parents = skew_join(
        nodes, parents, "parent_id", shared_stats["node_id", "n_children"], "left"
    )
    defaults = {
        "parent_conv_id": when(col("depth") > 0, col("conv_id")),
        "n_children": (~col("is_leaf")).cast("long"),
        "n_leaves": lit(1),
        "saved_chars": lit(0),
    }
    return (
        with_parents.join(shared_stats.drop("conv_id"), "node_id", "left")
        .withColumns({name: coalesce(name, value) for name, value in defaults.items()})
        .drop("is_leaf")
    )
