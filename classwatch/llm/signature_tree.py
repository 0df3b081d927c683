"""Finding similar sets inside one bounded block with a tree of signatures.

Every set has a bitmap with a bit for each element's slot. Sets are ordered by
size, after those that are known to be linked, and nodes hold the OR of the bitmaps and the range of sizes below them. Two
nodes are visited together, from the root down, only while their common bits still
allow the overlap that the smallest sets below them would need.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
SLOTS = 4096


def overlap(x: np.ndarray, y: np.ndarray) -> int:
    """Number of common elements of two sorted arrays without repeats."""
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set."""
    bits = np.zeros((len(sets), SLOTS), np.uint8)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits[owner, np.concatenate(sets).astype(np.uint64) % np.uint64(SLOTS)] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


def similar(sets: list[np.ndarray], sizes: np.ndarray, percent: int, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is at least ``percent`` in 100.

    ``sizes`` are the full sizes; ``sets`` may leave out elements that no other set has.
    Sets marked in ``linked`` are connected already.
    Pairs that other links already connect are not compared, so a large group of near
    copies costs about one comparison per member.
    """
    order = np.lexsort((sizes, ~linked))
    sets, sizes = [np.sort(sets[i]) for i in order], sizes[order].astype(np.int64)
    bits = bitmaps(sets)
    spare = np.array([len(s) for s in sets]) - np.bitwise_count(bits).sum(axis=1)
    levels = [(bits, sizes, sizes, spare)]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        steps = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        levels.append(tuple(step.reduceat(x, starts, axis=0) for step, x in zip(steps, levels[-1])))

    group, links = np.arange(len(sets)), []
    group[: linked.sum()] = 0
    visits = [(len(levels) - 1, 0, 0)]
    while visits:
        level, i, j = visits.pop()
        span = FANOUT**level
        left, right = group[i * span : (i + 1) * span], group[j * span : (j + 1) * span]
        if left[0] == right[0] and (left == left[0]).all() and (right == left[0]).all() and (level or i != j):
            continue
        if level == 0:
            common = overlap(sets[i], sets[j])
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
            continue
        bits, low, high, spare = levels[level - 1]
        a, b = slice(i * FANOUT, (i + 1) * FANOUT), slice(j * FANOUT, (j + 1) * FANOUT)
        most = np.bitwise_count(bits[a, None] & bits[None, b]).sum(axis=2) + np.minimum(spare[a, None], spare[None, b])
        fits = (100 + percent) * most >= percent * (low[a, None] + low[None, b])
        fits &= (100 * high[None, b] >= percent * low[a, None]) & (100 * high[a, None] >= percent * low[None, b])
        for p, q in zip(*(x.tolist() for x in np.nonzero(fits))):
            p, q = p + i * FANOUT, q + j * FANOUT
            if p < q or (p == q and level > 1):
                visits.append((level - 1, p, q))
    return links
