"""Cheapest repairs of turn sequences, shared by all conversations that end alike.

A signature has one letter for each turn: ``s``, ``u``, ``a`` or ``o`` for the role
(system, user, assistant or another), in upper case when the text is cut off, or
``x`` when the turn has to go. Signatures read from their end form an acyclic
automaton with one node for each different ending. What follows a turn decides the
rest of the repair, so a node holds the cheapest cost to go and the best edits for
every state of the grammar ``(s?(ua)+)?``, once for all conversations through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # added for a turn that stays although its text is cut off

# States of the grammar, by the last role written; the role that has to follow leads to the next state.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEVER = 1 << 60

# A node has for each state (cost to go, edits), edits being (letter, later edits) or None.
Node = list[tuple[int, tuple | None]]


def _edit(letter: str, then: tuple[int, tuple | None], more: int = 0) -> tuple[int, tuple]:
    return then[0] + COSTS[letter] + more, (letter, then[1])


def _best(*options: tuple[int, tuple | None]) -> tuple[int, tuple | None]:
    """The cheapest option; of equal ones that with the least first letter, which always differs."""
    return min(options, key=lambda o: (o[0], o[1][0] if o[1] else ""))


def _with_inserts(node: Node) -> Node:
    """Let every state also begin with an inserted turn. A third one in a row never pays."""
    user = _best(node[USER], _edit(INSERT, node[ASSISTANT]))
    assistant = _best(node[ASSISTANT], _edit(INSERT, node[USER]))
    return [_best(node[START], _edit(INSERT, user)), _best(node[SYSTEM], _edit(INSERT, user)), user, assistant]


END = _with_inserts([(0, None), (NEVER, None), (NEVER, None), (0, None)])


def node_before(letter: str, after: Node) -> Node:
    """The node of an ending that is longer by one turn in front."""
    found = []
    role, more = ROLES.get(letter.lower()), CUT_OFF if letter.isupper() else 0
    for state in range(4):
        options = [_edit(DELETE, after[state])]
        if letter != "x":
            options.append(_edit(REROLE, after[FOLLOWS[state]], more))
            if role == FOLLOWS[state] or (role == SYSTEM and state == START):
                options.append(_edit(KEEP, after[role], more))
        found.append(_best(*options))
    return _with_inserts(found)


def repairs(endings: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for signatures given in reverse and in sorted order.

    Sorted neighbours share their longest common ending, so each node is made once
    and only the nodes of the last signature are held.
    """
    path, last, found = [END], "", (0, "")
    for ending in endings:
        if ending != last:
            shared = 0
            for a, b in zip(ending, last):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for letter in ending[shared:]:
                path.append(node_before(letter, path[-1]))
            cost, edits = path[-1][START]
            letters = []
            while edits:
                letters.append(edits[0])
                edits = edits[1]
            last, found = ending, (cost, "".join(letters))
        yield found
