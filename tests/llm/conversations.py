"""Pure Python reference implementations of the conversation operators."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_sorted_turns(rows, blank=""):
    """Group ``(turn, role, text)`` by conversation, sorted by turn (nulls first), role and text."""
    chats = defaultdict(list)
    for conv_id, turn, *message in rows:
        if conv_id is not None:
            chats[conv_id].append(
                (turn, *(blank if value is None else value for value in message))
            )
    return {
        conv_id: sorted(
            chat, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, chat in chats.items()
    }


def find_faults(chat):
    seen = set()
    for _, role, text in chat:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_best_repair(chat):
    """Return the ``(cost, audit, turns)`` of the minimum-cost repair.

    Uses dynamic programming, keeping the best partial repair for each initial of the last role.
    """

    def extend_repairs(repairs, edit, edit_cost, role, text):
        for cost, audit, turns in repairs:
            initials = "".join(
                turn_role[:1] or "?" for turn_role, _ in (*turns[-1:], (role, text))
            )
            if initials in ("s", "u", "su", "ua", "au"):
                yield cost + edit_cost, audit + edit, (*turns, (role, text))

    def with_insertions(repairs):
        for role in ("user", "assistant", "user"):
            repairs = [*repairs, *extend_repairs(repairs, "I", 2, role, "")]
        return repairs

    def last_role_initial(repair):
        return repair[2][-1][0][0] if repair[2] else ""

    repairs = [(0, "", ())]
    for (_, role, text), fault in zip(chat, find_faults(chat)):
        repairs, penalty = with_insertions(repairs), fault == "truncated"
        candidates = [(cost + 3, audit + "D", turns) for cost, audit, turns in repairs]
        if fault not in ("blank", "duplicate"):
            candidates += extend_repairs(repairs, "K", penalty, role, text)
            for new_role in ("user", "assistant"):
                candidates += extend_repairs(repairs, "R", 2 + penalty, new_role, text)
        repairs = {
            last_role_initial(repair): repair
            for repair in sorted(candidates, reverse=True)
        }.values()
    return min(
        repair
        for repair in with_insertions(repairs)
        if last_role_initial(repair) in ("", "a")
    )


def repair_report(chat):
    """Return counts of gaps, each fault type and invalid role transitions, then cost and audit."""
    turn_numbers = {turn for turn, _, _ in chat} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        list(find_faults(chat)).count, ("blank", "duplicate", "truncated")
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(chat)
    )
    return n_gaps, *fault_counts, n_invalid_transitions, *find_best_repair(chat)[:2]


def trie_nodes(chats):
    """Map each conversation prefix to the statistics of its trie node.

    These are the minimum conversation ID, depth, parent's minimum ID, counts of conversations,
    children and leaves, characters saved by sharing in the subtree, and IDs that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(row[1:] for row in chat[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    internal_nodes, nodes = set(parents), {}
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        nodes[prefix] = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            parents.count(prefix),
            sum(node not in internal_nodes for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            [conv_id for conv_id in conv_ids if len(chats[conv_id]) == len(prefix)],
        )
    return nodes
