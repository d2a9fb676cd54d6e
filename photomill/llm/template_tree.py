"""A per-host trie of URL path templates that merges siblings with similar label distributions."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

ANY_SEGMENT = "*"
ANY_REST = "**"

# Critical value for the G-test at the 5% significance level with one degree of freedom.
_CHI2_CRITICAL_VALUE = 3.841

_MAX_NAMES_SHOWN = 8


@dataclass(eq=False)
class Branch:
    """A trie node with the URL label counts of its subtree and the patterns that end at it."""

    n_labelled: int = 0
    n_bad: int = 0
    patterns: list[str] = field(default_factory=list)
    children: dict[str, "Branch"] = field(default_factory=dict)

    def add(self, pattern: str, n_labelled: int, n_bad: int) -> None:
        """Insert a ``/``-separated pattern and add its URL counts to every node on its path."""
        path = [self]
        for segment in filter(None, pattern.split("/")):
            path.append(path[-1].children.setdefault(segment, Branch()))
        for branch in path:
            branch.n_labelled += n_labelled
            branch.n_bad += n_bad
        path[-1].patterns.append(pattern)

    def templates(self, prefix: str = "") -> Iterator[tuple[str, str]]:
        """Merge similar siblings top-down and yield ``(pattern, template)`` pairs."""
        stack = [(prefix, self)]
        while stack:
            template, branch = stack.pop()
            yield from ((pattern, template or "/") for pattern in branch.patterns)
            stack += [
                (f"{template}/{name}", child)
                for name, child in branch._merged_children()
            ]

    def _merged_children(self) -> list[tuple[str, "Branch"]]:
        children = sorted(self.children.items(), key=lambda c: (-c[1].n_labelled, c[0]))
        return [
            (g.spelled, g.branch)
            for name, g in merge_siblings(children)
            if name == g.leader
        ]

    def _resembles(self, other: "Branch") -> bool:
        """Return True if the G-test finds no significant difference on any shared path."""
        stack = [(self, other)]
        while stack:
            a, b = stack.pop()
            if _g_statistic(a, b) > _CHI2_CRITICAL_VALUE:
                return False
            stack += [
                (a.children[n], c) for n, c in b.children.items() if n in a.children
            ]
        return True

    def _absorb(self, other: "Branch") -> None:
        stack = [(self, other)]
        while stack:
            dst, src = stack.pop()
            dst.n_labelled += src.n_labelled
            dst.n_bad += src.n_bad
            dst.patterns += src.patterns
            stack += [
                (dst.children.setdefault(n, Branch()), c)
                for n, c in src.children.items()
            ]


@dataclass(eq=False)
class SiblingGroup:
    """Merged siblings: the combined branch, the member count, and the largest members' names."""

    branch: Branch
    names: list[str]
    size: int = 1

    @property
    def leader(self) -> str:
        return self.names[0]

    @property
    def spelled(self) -> str:
        """The display name: ``{a|b}``, or the largest member and a count if there are many."""
        if self.size == 1:
            return self.leader
        show_all = self.size <= _MAX_NAMES_SHOWN
        display_names = (
            sorted(self.names) if show_all else [self.leader, f"{self.size - 1} more"]
        )
        return "{" + "|".join(display_names) + "}"

    def add(self, name: str, branch: Branch) -> None:
        self.branch._absorb(branch)
        self.names = [*self.names, name][:_MAX_NAMES_SHOWN]
        self.size += 1


def merge_siblings(
    siblings: Iterable[tuple[str, Branch]],
) -> Iterator[tuple[str, SiblingGroup]]:
    """Merge each sibling into the first similar group and yield ``(name, group)`` pairs.

    `siblings` must be sorted largest first. Only the groups are held in memory. Group leaders are
    yielded last, once the groups are complete.
    """
    groups: list[SiblingGroup] = []
    for name, branch in siblings:
        candidates = groups if branch.n_labelled else []
        if similar_group := next(
            (g for g in candidates if g.branch._resembles(branch)), None
        ):
            similar_group.add(name, branch)
            yield name, similar_group
        else:
            groups.append(SiblingGroup(branch, [name]))
    yield from ((group.leader, group) for group in groups)


def _g_statistic(a: Branch, b: Branch) -> float:
    """Return twice the log-likelihood ratio of per-branch versus pooled bad-URL rates."""

    def log_lik(n_bad: int, n: int) -> float:
        return sum(k * math.log(k / n) for k in (n_bad, n - n_bad) if k)

    pooled_log_lik = log_lik(a.n_bad + b.n_bad, a.n_labelled + b.n_labelled)
    return 2 * (
        log_lik(a.n_bad, a.n_labelled) + log_lik(b.n_bad, b.n_labelled) - pooled_log_lik
    )
