"""The cheapest edits that turn a list of chat roles into a proper conversation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

# The role before decides which may follow; "-" stands for the beginning.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

DELETE, RENAME, INSERT, TRUNCATED = 2, 1, 5, 5

# Moves name edits and new roles: D and K delete or keep a turn, u and a rename its
# role, U and A insert an empty turn.  Audits only say which kind of edit it is.
AUDIT = str.maketrans("uaUA", "RRII")

# Conversations up to this length are often alike, so their edits are remembered.
REMEMBERED_TURNS = 40


class EditPaths:
    """Sequences of moves as nodes of a tree, in which sequences share their prefixes.

    Every node knows its ancestors 1, 2, 4, ... steps up and a rolling hash of its
    whole audit.  Two audits are compared by a search for their longest common
    prefix, which takes a logarithmic number of steps.  Equal hashes are verified
    edit by edit, back to a place that the sequences share or that was found equal
    before, so a collision never decides.
    """

    def __init__(self, modulus: int = 2**61 - 1, base: int = 1_000_003):
        self.modulus, self.base = modulus, base
        self.moves, self.edits, self.depths, self.hashes = [""], [""], [0], [0]
        self.ancestors: list[list[int]] = [[]]
        self.twins: dict[int, int] = {}  # from a node to an older one with the same audit

    def add(self, node: int, move: str) -> int:
        """The sequence ``node`` followed by ``move``."""
        edit = move.translate(AUDIT)
        up = [node]
        while len(self.ancestors[up[-1]]) >= len(up):
            up.append(self.ancestors[up[-1]][len(up) - 1])
        self.moves.append(move)
        self.edits.append(edit)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * self.base + ord(edit)) % self.modulus)
        self.ancestors.append(up)
        return len(self.moves) - 1

    def prefix(self, node: int, depth: int) -> int:
        """The first ``depth`` moves of a sequence."""
        while (rest := self.depths[node] - depth) > 0:
            node = self.ancestors[node][rest.bit_length() - 1]
        return node

    def text(self, node: int, letters: Sequence[str]) -> str:
        found = []
        while node:
            found.append(letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(found))

    def sequence(self, node: int) -> str:
        """All moves up to ``node``."""
        return self.text(node, self.moves)

    def _oldest(self, node: int) -> int:
        while node in self.twins:
            node = self.twins[node]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two sequences of one length have the same audit, edit by edit."""
        walked = []
        while (x := self._oldest(a)) != (y := self._oldest(b)):
            if self.edits[a] != self.edits[b]:
                return False
            walked.append((x, y))
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        for x, y in walked:
            x, y = self._oldest(x), self._oldest(y)
            if x != y:
                self.twins[max(x, y)] = min(x, y)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether the audit of ``a`` comes before that of ``b`` in ASCII order."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.prefix(a, depth), self.prefix(b, depth)
        if self.hashes[x] == self.hashes[y]:
            if self.same(x, y):
                return self.depths[a] < self.depths[b]
        else:
            for step in reversed(range(len(self.ancestors[x]))):
                if step < len(self.ancestors[x]):
                    up, other = self.ancestors[x][step], self.ancestors[y][step]
                    if self.hashes[up] != self.hashes[other]:
                        x, y = up, other
            if self.same(self.ancestors[x][0], self.ancestors[y][0]):
                return self.edits[x] < self.edits[y]
        # Different audits with one hash hide where the sequences part.
        return self.text(a, self.edits) < self.text(b, self.edits)


def _edited(turns: str, entering: str, modulus: int) -> dict[str, tuple[int, str]]:
    """For each role to end with, the least cost and its moves, when ``entering`` came before.

    ``turns`` has two characters a turn: the role's initial and a fault, where b
    and d mean that the turn must go and t that its text is cut off.  Moves are
    tried turn by turn; per role at the end only the cheapest sequence goes on,
    and of equally cheap ones that with the least audit.  That is enough: such
    sequences have edited the same turns, so neither audit begins with the other.
    """
    paths = EditPaths(modulus)
    best = {entering: (0, 0)}

    def offer(found: dict, role: str, cost: int, node: int, move: str) -> bool:
        if role in found and found[role][0] < cost:
            return False
        new = paths.add(node, move)
        if role in found and found[role][0] == cost and not paths.less(new, found[role][1]):
            return False
        found[role] = cost, new
        return True

    for at in range(0, len(turns), 2):
        initial, fault = turns[at], turns[at + 1]
        # Two inserted turns can lead to any role that may be inserted.
        for _ in range(2):
            for role, (cost, node) in list(best.items()):
                new = FOLLOWS[role][-1]
                if new not in best or best[new][0] >= cost + INSERT:
                    offer(best, new, cost + INSERT, node, new.upper())
        found: dict[str, tuple[int, int]] = {}
        for role, (cost, node) in best.items():
            offer(found, role, cost + DELETE, node, "D")
            if fault in "bd":
                continue
            stays = cost + (TRUNCATED if fault == "t" else 0)
            if initial in FOLLOWS[role]:
                offer(found, initial, stays, node, "K")
            new = FOLLOWS[role][-1]
            offer(found, new, stays + RENAME, node, new)
        best = found
    return {role: (cost, paths.sequence(node)) for role, (cost, node) in best.items()}


@lru_cache(maxsize=1 << 16)
def _remembered(turns: str, entering: str, modulus: int) -> dict[str, tuple[int, str]]:
    return _edited(turns, entering, modulus)


def edit_part(turns: str, entering: Iterable[str], modulus: int = 2**61 - 1) -> dict[str, dict[str, tuple[int, str]]]:
    """The cheapest edits of a part of a conversation, by the role before it and the one at its end."""
    edited = _remembered if len(turns) <= 2 * REMEMBERED_TURNS else _edited
    return {role: edited(turns, role, modulus) for role in entering}


def join_parts(parts: Sequence[dict[str, dict[str, tuple[int, str]]]]) -> tuple[int, list[str]]:
    """The cheapest edits of a conversation given those of its parts: the cost, and each part's moves.

    A conversation is empty or ends with the assistant.  Sequences of parts are
    linked lists (before, moves), which are compared from where they differ.
    """
    def audit_from_fork(a: tuple | None, b: tuple | None) -> tuple[str, str]:
        one, other = [], []
        while a is not b:
            one.append(a[1])
            other.append(b[1])
            a, b = a[0], b[0]
        return tuple("".join(reversed(moves)).translate(AUDIT) for moves in (one, other))

    def better(new: tuple[int, tuple], old: tuple[int, tuple] | None) -> bool:
        if old is None or new[0] != old[0]:
            return old is None or new[0] < old[0]
        mine, theirs = audit_from_fork(new[1], old[1])
        return mine < theirs

    best: dict[str, tuple[int, tuple | None]] = {"-": (0, None)}
    for number, part in enumerate(parts):
        found: dict[str, tuple[int, tuple]] = {}
        for before, (cost, sequence) in best.items():
            for role, (more, moves) in part[before].items():
                if number == len(parts) - 1:
                    # Insert what is missing after the last turn.
                    missing = {"s": "UA", "u": "A"}.get(role, "")
                    role, more, moves = "end", more + INSERT * len(missing), moves + missing
                new = cost + more, (sequence, moves)
                if better(new, found.get(role)):
                    found[role] = new
        best = found
    cost, sequence = best["end"]
    moves = []
    while sequence:
        moves.append(sequence[1])
        sequence = sequence[0]
    return cost, moves[::-1]
