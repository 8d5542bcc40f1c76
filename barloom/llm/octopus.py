"""Task-local Merkle tree operations and multiproofs.

Nodes are addressed by level (0 for the leaves) and position within the level. The paths from several leaves to the
root merge quickly, so most siblings along one path lie on another. A *multiproof* therefore stores only the *helper*
nodes: the siblings that lie on none of the paths (the Octopus algorithm; Aumasson and Endignoux, 2018).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

# Known digests in one tree level, keyed by position.
Level = dict[int, str]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout with one parent per group of ``fan_out`` nodes. A level's last group may be a single node."""

    leaves: int
    fan_out: int

    @property
    def widths(self) -> list[int]:
        """The number of nodes in each level below the root. A single leaf is its own root."""
        widths, width = [], self.leaves
        while width > 1:
            widths.append(width)
            width = -(-width // self.fan_out)
        return widths

    def helpers(self, positions: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield (level, position) for each node in the minimal multiproof of these leaves, in ascending order."""
        known = set(positions)
        for level, width in enumerate(self.widths):
            groups = self._runs(known, width)
            yield from (
                (level, pos)
                for group in groups.values()
                for pos in group
                if pos not in known
            )
            known = groups.keys()

    def derive(self, leaves: Level, helpers: Iterator[str]) -> tuple[list[Level], str]:
        """Return the path and sibling digests for each level, and the root digest. Consumes ``helpers`` as needed."""
        levels, known = [], leaves
        for width in self.widths:
            groups = self._runs(known, width)
            level = {
                pos: known.get(pos) or next(helpers)
                for group in groups.values()
                for pos in group
            }
            known = {
                parent: hash_digests(level[pos] for pos in group)
                for parent, group in groups.items()
            }
            levels.append(level)
        return levels, known[0]

    def siblings(self, level: Level, position: int) -> tuple[str, str]:
        """Return the concatenated digests of a node's left siblings and of its right siblings."""
        group_start = position - position % self.fan_out
        left = range(group_start, position)
        right = range(position + 1, group_start + self.fan_out)
        return "".join(level[sibling] for sibling in left), "".join(
            level.get(sibling, "") for sibling in right
        )

    def parents(self, digests: list[str]) -> list[str]:
        """Return the parent digests of consecutive nodes. The first node must start a sibling group."""
        return [hash_digests(group) for group in batched(digests, self.fan_out)]

    def _runs(self, positions: Iterable[int], width: int) -> dict[int, range]:
        parents = sorted({pos // self.fan_out for pos in positions})
        return {
            parent: range(
                parent * self.fan_out, min((parent + 1) * self.fan_out, width)
            )
            for parent in parents
        }


def hash_digests(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()
