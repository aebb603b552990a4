"""Find the minimum-cost edits that make a role sequence match a grammar, using generalised LR (GLR) parsing.

The parser tracks all candidate parses on a graph-structured stack. It forks on LR table conflicts and, at every turn,
on each weighted edit: delete the turn, shift it with its own or a reassigned role, or shift an inserted turn first.
Parses that reach the same top state over the same stack are merged, keeping the one with the lowest (cost, audit).

Role grammars only allow left recursion, so few stacks are reachable. A block of turns can therefore be parsed from
every possible stack independently of earlier blocks, which lets the blocks of a long conversation run in parallel.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

# Linked list of (LR state, parent stack). Parent stacks are shared between parses.
Stack = tuple[int, "Stack | None"]
# A turn's role initial and whether it is truncated; None for a turn that must be deleted.
Turn = tuple[str, bool] | None

# Sentinels for the entry of a conversation's first block and the exit of its last. All other values are stack ids.
START, ACCEPTED = -1, -2

_INITIAL_STACK: Stack = (0, None)
_MAX_STACKS = 256


@dataclass(frozen=True)
class RepairPolicy:
    """The grammar that conversations must match and the cost of each edit.

    The first rule's head is the start symbol, and single-character symbols are role initials. Inserted and reassigned
    turns must use a role from `assignable`. `truncated` is the penalty for each truncated turn that is kept.
    """

    rules: tuple[str, ...] = (
        "conversation:",
        "conversation: exchanges",
        "conversation: s exchanges",
        "exchanges: exchange",
        "exchanges: exchanges exchange",
        "exchange: u a",
    )
    assignable: tuple[str, ...] = ("user", "assistant")
    delete: int = 4
    rerole: int = 3
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.delete, self.rerole, self.truncated) < 0:
            raise ValueError(
                "An insertion must cost something, and no edit less than nothing"
            )
        if not cross_block(self, (), is_first=True, is_last=True):
            raise ValueError(
                "The grammar must allow a conversation of assignable roles alone, or an empty one"
            )

    def legal_pairs(self) -> list[str]:
        """Return the pairs of role initials that may be adjacent."""
        shifts = _get_parser(self).shifts
        transitions = (
            (role, fork)
            for roles in shifts.values()
            for role, forks in roles.items()
            for fork in forks
        )
        return sorted(
            {
                role + next_role
                for role, fork in transitions
                for next_role in shifts[fork]
            }
        )


class Edits(NamedTuple):
    """An edit sequence: its cost, edit codes (initials of Keep, Rerole, Delete, Insert) and resulting role initials."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, edit_code: str, role: str = "") -> "Edits":
        """Return a copy with one edit appended."""
        return Edits(self.cost + cost, self.audit + edit_code, self.roles + role)


class BlockTransition(NamedTuple):
    """A block's minimum-cost edits from an entry stack to an exit stack. `rank` orders the block's audit strings."""

    entry: int
    exit: int
    rank: int
    cost: int
    audit: str
    roles: str


@lru_cache(maxsize=2048)
def cross_block(
    policy: RepairPolicy, turns: tuple[Turn, ...], is_first: bool, is_last: bool
) -> list[BlockTransition]:
    """Return all transitions for a block. Without `is_last` it may still be last, so accepting exits are included."""
    parser, transitions = _get_parser(policy), []
    stack_ids = {stack: stack_id for stack_id, stack in enumerate(parser.shifts)}
    entries = (
        {START: parser.reduced(_INITIAL_STACK)}
        if is_first
        else {stack_id: [stack] for stack, stack_id in stack_ids.items()}
    )
    for entry_id, stacks in entries.items():
        graph = _StackGraph(stacks)
        for turn in turns:
            graph = parser.consume(parser.insert(graph), turn)
        if not is_last:
            transitions += [
                (entry_id, stack_ids[stack], edits) for stack, edits in graph
            ]
        transitions += [
            (entry_id, ACCEPTED, edits)
            for stack, edits in parser.insert(graph)
            if stack == parser.accepting
        ]
    ranks = _dense_rank_map(edits.audit for _, _, edits in transitions)
    return [
        BlockTransition(entry_id, exit_id, ranks[edits.audit], *edits)
        for entry_id, exit_id, edits in transitions
    ]


class Route:
    """The minimum-cost path through the blocks, choosing one transition per block from costs and ranks alone.

    Audit strings for the same turns are never prefixes of one another, so per-block ranks order the full strings.
    """

    def __init__(self) -> None:
        self._reached = {START: (0, 0, None)}

    def extend(self, block: object, transitions: Iterable[Sequence[int]]) -> None:
        """Extend the best paths with the next block's transitions, each given as (entry, exit, rank, cost)."""
        best_by_exit = {}
        for index, (entry_id, exit_id, rank, cost) in enumerate(transitions):
            if entry_id in self._reached:
                prev_cost, prev_rank, backpointer = self._reached[entry_id]
                candidate = (
                    prev_cost + cost,
                    (prev_rank, rank),
                    (backpointer, block, index),
                )
                if (
                    exit_id not in best_by_exit
                    or candidate[:2] < best_by_exit[exit_id][:2]
                ):
                    best_by_exit[exit_id] = candidate
        ranks = _dense_rank_map(sort_key for _, sort_key, _ in best_by_exit.values())
        self._reached = {
            exit_id: (cost, ranks[sort_key], backpointer)
            for exit_id, (cost, sort_key, backpointer) in best_by_exit.items()
        }

    def choices(self) -> list[tuple[object, int]]:
        """Return each block, in order, with the index of its selected transition."""
        path, backpointer = [], self._reached[ACCEPTED][2]
        while backpointer:
            backpointer, *choice = backpointer
            path.append(choice)
        return path[::-1]


class _StackGraph:
    """Graph-structured stack: one node per top state, with an edge to each parent stack that stores the best edits."""

    def __init__(self, stacks: Iterable[Stack] = ()):
        self._tops: dict[int, dict[Stack | None, Edits]] = defaultdict(dict)
        self.merge(stacks, Edits())

    def __iter__(self) -> Iterator[tuple[Stack, Edits]]:
        return (
            ((top, parent), edits)
            for top, edges in self._tops.items()
            for parent, edits in edges.items()
        )

    def merge(self, stacks: Iterable[Stack], edits: Edits) -> list[Stack]:
        """Merge in parses, keeping the best edits per stack. Return the stacks that were added or improved."""
        updated = []
        for top, parent in stacks:
            edges = self._tops[top]
            if parent not in edges or edits < edges[parent]:
                edges[parent] = edits
                updated.append((top, parent))
        return updated


class _Parser:
    """GLR parser over a policy's LR(0) table, with the result of each shift precomputed for every reachable stack."""

    def __init__(self, policy: RepairPolicy):
        rules = [
            (head, tuple(body.split()))
            for head, body in (rule.split(":", 1) for rule in policy.rules)
        ]
        self._policy = policy
        self._assignable = {role[0] for role in policy.assignable}
        self._moves, self._reductions = _build_lr_table(rules)
        self.accepting = self._moves[0][rules[0][0]], _INITIAL_STACK
        self.shifts: dict[Stack, dict[str, list[Stack]]] = {}
        stacks = self.reduced(_INITIAL_STACK)
        for stack in stacks:
            roles = {
                symbol: top
                for symbol, top in self._moves[stack[0]].items()
                if len(symbol) == 1
            }
            self.shifts[stack] = {
                role: self.reduced((top, stack)) for role, top in roles.items()
            }
            stacks.extend(
                fork
                for forks in self.shifts[stack].values()
                for fork in forks
                if fork not in stacks
            )
            if len(stacks) > _MAX_STACKS:
                raise ValueError(
                    "A role grammar may recurse only at the left end of its rules"
                )

    def reduced(self, stack: Stack) -> list[Stack]:
        """Return the stacks reachable by zero or more reductions, excluding those in a reduce-only state."""
        forks = (
            [stack] if self._moves[stack[0]] or not self._reductions[stack[0]] else []
        )
        for head, length in self._reductions[stack[0]]:
            parent = stack
            for _ in range(length):
                parent = parent[1]
            forks += self.reduced((self._moves[parent[0]][head], parent))
        return forks

    def insert(self, graph: _StackGraph) -> _StackGraph:
        """Extend `graph` in place with the parses reachable by inserting any number of turns."""
        pending = list(graph)
        for stack, edits in pending:
            for role in self._assignable & self.shifts[stack].keys():
                next_edits = edits.then(self._policy.insert, "I", role)
                pending += [
                    (fork, next_edits)
                    for fork in graph.merge(self.shifts[stack][role], next_edits)
                ]
        return graph

    def consume(self, graph: _StackGraph, turn: Turn) -> _StackGraph:
        """Return the parses that result from deleting, keeping or reassigning the next turn."""
        policy, next_graph = self._policy, _StackGraph()
        for stack, edits in graph:
            next_graph.merge([stack], edits.then(policy.delete, "D"))
            if turn is None:
                continue
            original_role, is_truncated = turn
            for role, forks in self.shifts[stack].items():
                if role == original_role:
                    next_graph.merge(
                        forks, edits.then(policy.truncated * is_truncated, "K", role)
                    )
                elif role in self._assignable:
                    next_graph.merge(
                        forks,
                        edits.then(
                            policy.truncated * is_truncated + policy.rerole, "R", role
                        ),
                    )
        return next_graph


_get_parser = cache(_Parser)


def _build_lr_table(
    rules: list[tuple[str, tuple[str, ...]]],
) -> tuple[list[dict[str, int]], list[list[tuple[str, int]]]]:
    """Build the LR(0) table: each state's transitions by symbol, and its reductions as (rule head, body length)."""

    def closure(kernel: Iterable[tuple]) -> frozenset:
        items = list(kernel)
        for _, body, dot in items:
            items.extend(
                (*rule, 0)
                for rule in rules
                if body[dot : dot + 1] == rule[:1] and (*rule, 0) not in items
            )
        return frozenset(items)

    states = [closure([("", rules[0][:1], 0)])]
    transitions = []
    for state in states:
        transitions.append({})
        for symbol in sorted({body[dot] for _, body, dot in state if dot < len(body)}):
            target = closure(
                (head, body, dot + 1)
                for head, body, dot in state
                if body[dot : dot + 1] == (symbol,)
            )
            if target not in states:
                states.append(target)
            transitions[-1][symbol] = states.index(target)
    return transitions, [
        sorted((head, dot) for head, body, dot in state if head and dot == len(body))
        for state in states
    ]


def _dense_rank_map(values: Iterable) -> dict:
    return {value: rank for rank, value in enumerate(sorted(set(values)))}
