"""A compressed radix trie of byte strings that stays within a memory budget."""

from collections.abc import Iterator
from dataclasses import dataclass, field

_NODE_BYTES = 400


@dataclass(slots=True)
class Terminal:
    """Aggregate state for one key: its minimum owner, occurrence count and member records."""

    owner: tuple
    size: int
    members: list

    def absorb(self, other: "Terminal") -> None:
        self.owner = min(self.owner, other.owner)
        self.size += other.size
        self.members += other.members


Entry = tuple[bytes, Terminal]


@dataclass(slots=True)
class _Node:
    edge: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None
    spilled: bool = False

    def split(self, offset: int) -> None:
        child = _Node(self.edge[offset:], self.children, self.terminal, self.spilled)
        self.edge, self.children = self.edge[:offset], {child.edge[0]: child}
        self.terminal, self.spilled = None, False


class PatriciaTrie:
    """A trie that merges the terminals of duplicate keys and spills subtrees above `max_bytes`.

    Later inserts into a spilled subtree are also returned to the caller, so a key's occurrences are
    either all merged in memory or all spilled. At least one key always remains in memory.
    """

    def __init__(self, max_bytes: float = float("inf")):
        self.max_bytes = max_bytes
        self.n_bytes = 0
        self._root = _Node(b"")

    def insert(self, key: bytes, terminal: Terminal) -> list[Entry]:
        """Insert a key and return any entries spilled as a result."""
        node = self._node_for(key)
        if node.spilled:
            return [(key, terminal)]
        if node.terminal:
            node.terminal.absorb(terminal)
            return []
        node.terminal = terminal
        return self._spill() if self.n_bytes > self.max_bytes else []

    def entries(self) -> Iterator[Entry]:
        """Iterate over the (key, terminal) pairs still in memory."""
        return _iter_entries(self._root, b"")

    def _node_for(self, key: bytes) -> _Node:
        node, depth = self._root, 0
        while depth < len(key) and not node.spilled:
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.n_bytes += len(child.edge) + _NODE_BYTES
            elif not key.startswith(child.edge, depth):
                child.split(_common_prefix_length(child.edge, key[depth:]))
                self.n_bytes += _NODE_BYTES
            node, depth = child, depth + len(child.edge)
        return node

    def _spill(self) -> list[Entry]:
        """Spill the largest subtrees until half the memory budget is free, descending as needed."""
        spilled, node, prefix = [], self._root, b""
        while self.n_bytes > self.max_bytes / 2:
            candidates = sorted(
                (c for c in node.children.values() if not c.spilled),
                key=_estimate_subtree_bytes,
            )
            while (
                len(candidates) > (node.terminal is None)
                and self.n_bytes > self.max_bytes / 2
            ):
                largest = candidates.pop()
                spilled += _iter_entries(largest, prefix)
                self.n_bytes -= _estimate_subtree_bytes(largest)
                node.children[largest.edge[0]] = _Node(largest.edge[:1], spilled=True)
            if not candidates:
                break
            node, prefix = candidates[-1], prefix + candidates[-1].edge
        return spilled


def _common_prefix_length(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    difference = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (difference.bit_length() + 7) // 8


def _estimate_subtree_bytes(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        total += len(node.edge) + _NODE_BYTES
        stack += (child for child in node.children.values() if not child.spilled)
    return total


def _iter_entries(top: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(prefix, top)]
    while stack:
        parent_key, node = stack.pop()
        key = parent_key + node.edge
        if node.terminal:
            yield key, node.terminal
        stack += [(key, child) for child in node.children.values()]
