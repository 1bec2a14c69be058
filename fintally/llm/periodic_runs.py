"""Finding runs: stretches of words that repeat with a period, such as a line pasted many times.

The words of many texts form one sequence with one suffix array. Blocks of 4, 8, 16, ... words, laid so that
each overlaps half of the next, ask where they occur again. Occurrences of a block no
farther apart than its length lie at equal distances, and that distance is the block's period. So
the next occurrence, found by a wavelet tree over the suffix array, is all that has to be asked for. Blocks in a
row with one period make up a run, whose ends then lie less than half a block away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this often. Shorter ones need not hold a whole block.
MIN_REPEATS = 4
SMALLEST_BLOCK = 4
#: Words that are searched together; a longer text is searched by itself.
WORDS_AT_ONCE = 400_000


def suffix_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``words``, sorted by the first ``longest`` words at least, and the blocks that occur more than once.

    Each entry of the list has a block length with the starts of its blocks and, for each, the first and
    last-but-one place of its occurrences in the suffix array. Only suffixes that are still tied are
    sorted again when the sorted length doubles.
    """
    count = len(words)
    order = np.argsort(words)
    rank = np.empty(count, np.int64)
    slots, same = np.arange(count), words[order]
    changed = np.concatenate(([True], same[1:] != same[:-1]))
    length, blocks = 1, []
    while True:
        first = np.flatnonzero(changed)
        sizes = np.diff(np.append(first, len(slots)))
        heads, sizes = np.repeat(slots[first], sizes), np.repeat(sizes, sizes)
        rank[order[slots]] = heads
        tied = sizes > 1
        slots, heads, sizes = slots[tied], heads[tied], sizes[tied]
        starts = order[slots]
        if length >= SMALLEST_BLOCK:
            laid = starts % max(1, length // 2) == 0 if length > SMALLEST_BLOCK else np.ones(len(starts), bool)
            blocks.append((length, starts[laid], heads[laid], (heads + sizes)[laid]))
        if not len(slots) or length >= longest:
            return order, blocks
        after = np.where(starts + length < count, rank[np.minimum(starts + length, count - 1)] + 1, 0)
        key = heads * (count + 1) + after
        again = np.argsort(key)
        order[slots], key = starts[again], key[again]
        changed = np.concatenate(([True], key[1:] != key[:-1]))
        length *= 2


def _tree_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The levels of a wavelet tree from the highest bit down, made one at a time: the bit, and how many
    of the values before each place have it unset."""
    for bit in reversed(range(int(values.max()).bit_length())):
        unset = (values >> bit) & 1 == 0
        before = np.zeros(len(values) + 1, np.int64)
        np.cumsum(unset, out=before[1:])
        yield bit, before
        values = np.concatenate([values[unset], values[~unset]])


def range_successors(values: np.ndarray, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each query the smallest of ``values[low:high]`` that is larger than ``after``, or -1.

    ``values`` are different and not negative. The first way down the tree counts the values up to
    ``after``, the second picks the one that follows them.
    """
    left, right, smaller, bound = low, high, np.zeros(len(low), np.int64), after + 1
    beyond = bound >> int(values.max()).bit_length() > 0
    for bit, before in _tree_levels(values):
        lows, highs, goes = before[left], before[right], (bound >> bit) & 1 == 1
        smaller = smaller + np.where(goes, highs - lows, 0)
        left = np.where(goes, before[-1] + left - lows, lows)
        right = np.where(goes, before[-1] + right - highs, highs)
    found = ~beyond & (smaller < high - low)
    left, right, place, result = low, high, smaller, np.zeros(len(low), np.int64)
    for bit, before in _tree_levels(values):
        lows, highs = before[left], before[right]
        goes = place >= highs - lows
        place = np.where(goes, place - (highs - lows), place)
        result |= goes.astype(np.int64) << bit
        left = np.where(goes, before[-1] + left - lows, lows)
        right = np.where(goes, before[-1] + right - highs, highs)
    return np.where(found, result, -1)


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, way: int, steps: int) -> np.ndarray:
    """How many words in a row, from ``at`` on in direction ``way``, equal those one period back inside; ``steps`` at most."""
    places = at[:, None] + way * np.arange(steps)
    inside = (places >= 0) & (places < len(words))
    equal = words[np.where(inside, places, 0)] == words[np.where(inside, places - way * period[:, None], 0)]
    return np.logical_and.accumulate(inside & equal, axis=1).sum(axis=1)


def find_runs(words: np.ndarray, longest: int, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence of numbers, by start, then period.

    No run holds more than ``longest`` numbers. A run can't be made longer at either end.
    """
    nothing = np.zeros(0, np.int64)
    if not len(words):
        return nothing, nothing, nothing
    order, blocks = suffix_blocks(words, max(SMALLEST_BLOCK, longest // 2))
    sizes = np.concatenate([np.full(len(starts), length) for length, starts, _, _ in blocks] or [nothing])
    if not len(sizes):
        return nothing, nothing, nothing
    starts, low, high = (np.concatenate([block[i] for block in blocks]) for i in (1, 2, 3))
    period = range_successors(order, low, high, starts) - starts
    # each period belongs to one block length only
    near = (period > np.where(sizes > SMALLEST_BLOCK, sizes // 2, 0)) & (period <= sizes)
    sizes, starts, period = sizes[near], starts[near], period[near]
    found = []
    for size in np.unique(sizes):
        own = sizes == size
        by = np.lexsort((starts[own], period[own]))
        at, p = starts[own][by], period[own][by]
        step = int(size) // 2 if size > SMALLEST_BLOCK else 1
        new = np.concatenate(([True], (np.diff(p) != 0) | (np.diff(at) > step)))
        first, last = at[new], at[np.append(new[1:], True)]
        p, end = p[new], last + size + p[new]
        if step > 1:
            first = first - _reach(words, first - 1, p, -1, step - 1)
            end = end + _reach(words, end, p, 1, step - 1)
        found.append((first, end - first, p))
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else (nothing, nothing, nothing)
    enough = length >= np.maximum(min_length, MIN_REPEATS * period)
    start, length, period = start[enough], length[enough], period[enough]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _collapse(texts: list[bytes], min_length: int) -> tuple[list[int], list[np.ndarray], list[bytes]]:
    """For texts that are searched together: how many runs each has, the runs, and what is left of each."""
    split = [text.split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(counts)
    kinds = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    # equal words of different texts get different numbers, so no run reaches from one text into the next
    words = np.repeat(np.arange(len(split)), counts) * len(kinds.dictionary) + kinds.indices.to_numpy()
    start, length, period = find_runs(words, int(counts.max(initial=0)), min_length)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0
    of = np.searchsorted(ends, start, side="right")
    left = []
    for own, end in zip(split, ends.tolist()):
        stays = kept[end - len(own):end]
        left.append(b" ".join(own if stays.all() else [word for word, stay in zip(own, stays.tolist()) if stay]))
    return np.bincount(of, minlength=len(split)).tolist(), [start - (ends - counts)[of], length, period], left


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every row of ``docs``.

    Words are what stands between ASCII white space. A run is a stretch of at least ``min_length`` words that
    repeats its smallest period four times or more and that no neighbouring word continues; ``runs`` lists their
    ``start`` (word number from 0), ``length`` and ``period`` by start, then period. ``collapsed_text`` has the words that no
    run covers after its first period, joined by one space. NULL and empty texts have no runs and nothing left.
    Columns of ``docs`` with these two names are replaced. A task needs some 150 bytes for each word of its longest text.
    """
    run = "runs array<struct<start: bigint, length: bigint, period: bigint>>"

    @F.arrow_udf(f"struct<{run.replace(' ', ': ', 1)}, collapsed_text: string>")
    def collapsed(column: pa.Array) -> pa.Array:
        counts: list[int] = []
        runs: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        left: list[bytes] = []
        waiting: list[bytes] = []

        def settle() -> None:
            found = _collapse(waiting, min_length)
            counts.extend(found[0])
            runs.append(found[1])
            left.extend(found[2])
            waiting.clear()

        held = 0
        for text in column:
            waiting.append((text.as_py() or "").encode())
            held += len(waiting[-1])
            if held >= 6 * WORDS_AT_ONCE:  # a word and its space take about six bytes
                settle()
                held = 0
        if waiting:
            settle()
        values = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*runs)],
                                            ["start", "length", "period"])
        offsets = pa.array(np.concatenate(([0], np.cumsum(counts, dtype=np.int64))).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, values),
                                           pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed_text"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed_text")]
    return docs.select(F.struct(*kept).alias("row"), collapsed(F.col(text_col)).alias("both")).select("row.*", "both.*")
