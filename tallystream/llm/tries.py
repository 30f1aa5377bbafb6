"""Double-array tries over symbol sequences, built and followed in numpy.

The child of the node in slot ``s`` for symbol ``c`` lies in slot ``base[s] + c``, if ``check`` of
that slot is ``s``.  So many positions of a text can take a step at once.
"""

from __future__ import annotations

import numpy as np


def double_array(parent: np.ndarray, symbol: np.ndarray, roots: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every node, and its base.

    Node ``i`` hangs from ``parent[i]`` by ``symbol[i]`` (from 1); the first ``roots`` nodes have no
    parent and get the slots of their own numbers.  Nodes with many children are placed first, so
    that the small ones fill the gaps.
    """
    slot, base = np.arange(len(parent)), np.zeros(len(parent), np.int64)
    width = int(symbol.max(initial=0)) + 1
    used = np.zeros(2 * len(parent) + 2 * width + 64, bool)
    used[:roots] = True
    above = parent[roots:]
    order = roots + np.lexsort((symbol[roots:], above, -np.bincount(above, minlength=1)[above]))
    first = np.flatnonzero(np.r_[True, np.diff(parent[order]) != 0]) if len(order) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(order)] if len(order) else first
    single = last - first == 1
    at, most = roots, len(parent)
    for a, b in zip(first[~single].tolist(), last[~single].tolist()):
        children = order[a:b]
        c = symbol[children]
        if 2 * len(c) <= most:  # small enough for gaps that were passed over
            at, most = roots, len(c)
        while True:
            while at + 256 + width > len(used):
                used = np.r_[used, np.zeros(len(used), bool)]
            free = at + np.arange(256)
            # Most places fail for one of the first few children.
            for some in (c[:16], c[16:256], c[256:]):
                free = free[~used[free[:, None] + some].any(1)]
            if len(free):
                break
            at += 256
        at = int(free[0])
        used[at + c] = True
        slot[children] = at + c
        base[parent[children[0]]] = at
    alone = order[first[single]]
    # From the width on, a base is never negative.
    gaps = width + np.flatnonzero(~used[width:])
    gaps = np.r_[gaps, len(used) + np.arange(max(0, len(alone) - len(gaps)))][: len(alone)]
    slot[alone] = gaps
    base[parent[alone]] = gaps - symbol[alone]
    return slot, base


def trie_nodes(start: np.ndarray, symbols: np.ndarray, length: np.ndarray, roots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes for the sequences ``symbols[i, :length[i]]`` below root ``start[i]``.

    Returns each sequence's node, and the parent and symbol of every node.
    """
    node = start.astype(np.int64)
    parents, labels, total = [np.full(roots, -1)], [np.zeros(roots, np.int64)], roots
    span = int(symbols.max(initial=0)) + 1
    for d in range(symbols.shape[1]):
        rows = np.flatnonzero(length > d)
        steps, which = np.unique(node[rows] * span + symbols[rows, d], return_inverse=True)
        node[rows] = total + which
        parents.append(steps // span)
        labels.append(steps % span)
        total += len(steps)
    return node, np.concatenate(parents), np.concatenate(labels)
