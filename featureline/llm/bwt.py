"""Repeated strings of a minimum length in one text, over its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

#: Prefix length that one machine word holds; the search starts from there.
WORD = 8


def first_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, zeros behind the end."""
    padded = np.zeros(len(text) + WORD, np.uint64)
    padded[: len(text)] = text
    key = np.zeros(len(text), np.uint64)
    for i in range(WORD):
        key = (key << np.uint64(8)) | padded[i : i + len(text)]
    return key


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` bytes at least, the inverse, and the sorted first bytes.

    Each step doubles the length by which suffixes are ordered and touches only those that
    are not yet alone.
    """
    n = len(text)
    key = first_bytes(text)
    order = np.argsort(key).astype(np.int32)
    heads = key[order]
    new = np.ones(n, bool)
    new[1:] = heads[1:] != heads[:-1]
    rank = np.empty(n + depth * 2, np.int64)
    rank[n:] = -1
    starts = np.flatnonzero(new)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    length = WORD
    while length < depth:
        alone = new & np.append(new[1:], True)
        rows = np.flatnonzero(~alone)
        if not len(rows):
            break
        at = order[rows]
        pair = (rank[at] << 32) | (rank[at + length] + 1)
        by = np.argsort(pair)
        at, pair = at[by], pair[by]
        order[rows] = at
        changed = np.ones(len(rows), bool)
        changed[1:] = pair[1:] != pair[:-1]
        new[rows] = changed
        rank[at] = np.maximum.accumulate(np.where(changed, rows, 0))
        length *= 2
    inverse = np.empty(n, np.int32)
    inverse[order] = np.arange(n, dtype=np.int32)
    return order, inverse, heads


def common_prefixes(text: np.ndarray, minimum: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and a mark on each row that shares less than ``minimum`` bytes with the row before.

    An interval holds the rows whose suffixes begin with one string. Extending the string to
    the left by each byte that precedes it in the transform gives the intervals of strings
    one byte longer, and an interval's end that was not marked before has a common prefix of
    exactly the old length. Going through the intervals by length finds common prefixes in
    increasing order, and the search stops at ``minimum``.
    """
    n = len(text)
    order, inverse, heads = sort_suffixes(text, minimum)
    transform = text[order - 1]
    # The row of the suffix one byte longer; the first suffix has none.
    longer = inverse[order - 1].astype(np.int64)
    first_row = int(inverse[0]) if n else 0
    differ = np.zeros(n, np.uint64)
    differ[1:] = heads[1:] ^ heads[:-1]
    marked = np.ones(n + 1, bool)
    marked[1:n] = differ[1:] != 0
    ends = np.flatnonzero(marked[1:])
    starts = np.append(0, ends[:-1] + 1)
    # Only ends whose common prefix is one byte short of a word can lead to new ones.
    latest = np.ones(len(ends), bool)
    latest[:-1] = differ[ends[:-1] + 1] < 256
    low, high = starts[latest], ends[latest]
    for _ in range(WORD, minimum):
        if not len(low):
            break
        found_low, found_high = [], []
        sizes = high - low + 1
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // 2_000_000)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(low)]):
            size = sizes[a:b]
            begin = np.cumsum(size) - size
            rows = np.arange(size.sum()) - np.repeat(begin - low[a:b], size)
            owner = np.repeat(np.arange(b - a), size)
            keep = rows != first_row
            rows, owner = rows[keep], owner[keep]
            key = (owner << 32) | longer[rows]
            many = size.max() > 1
            if many:
                by = np.argsort(key)
                rows, owner, key = rows[by], owner[by], key[by]
            new = np.ones(len(rows), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (transform[rows[1:]] != transform[rows[:-1]])
            last = np.append(new[1:], True) if len(new) else new
            target = longer[rows]
            left, right = target[new], target[last]
            fresh = ~marked[right + 1]
            found_low.append(left[fresh])
            found_high.append(right[fresh])
        low, high = np.concatenate(found_low), np.concatenate(found_high)
        marked[high + 1] = True
    return order, marked[:n]


def repeated_starts(text: np.ndarray, minimum: int, weight: np.ndarray) -> np.ndarray:
    """Positions where a string of ``minimum`` bytes begins that begins elsewhere too.

    ``weight`` says how many times each position stands in the collection; 0 leaves it out.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    order, marked = common_prefixes(text, minimum)
    group = np.cumsum(marked) - 1
    total = np.bincount(group, weight[order])
    rows = np.flatnonzero((total[group] > 1) & (weight[order] > 0))
    return np.sort(order[rows])
