"""Recompression of word sequences: runs of a word, then pairs of neighbours, get
names that depend on nothing but their content, level by level. Equal passages
therefore have equal symbols inside, wherever they stand."""

from __future__ import annotations

import numpy as np

from fixturehouse.llm.word_hashes import BASE, mix, powers

#: Levels made. Symbols of the last depend on about ten words on average.
LEVELS = 4
INVERSE = pow(BASE, -1, 1 << 64)
PAIR, RUN = np.uint64(BASE), np.uint64(0xC2B2AE3D27D4EB4F)


def levels(words: np.ndarray, text: np.ndarray, longest: int):
    """For each level, the symbols whose making depends on at most ``longest`` words:
    (names, first word that matters, end of the words that matter). ``text`` is the
    number of the text that each word belongs to; symbols don't cross texts."""
    n = len(words)
    name, owner = words, text
    low, high = np.arange(n), np.arange(1, n + 1)
    known = np.ones(n, bool)  # whether all that matters lies inside the text
    yield name, low, high
    for level in range(LEVELS):
        m = len(name)
        if m < 2:
            return
        inside = owner[1:] == owner[:-1]
        if level == 0:  # runs of one word; their ends depend on the words beside them
            start = np.append(True, ~inside | (name[1:] != name[:-1]))
            first = np.flatnonzero(start)
            last = np.append(first[1:], m) - 1
            size = last - first + 1
            name = np.where(size > 1, mix(name[first] * RUN + size.astype(np.uint64)), name[first])
            left_edge = np.append(True, owner[first[1:]] != owner[first[1:] - 1])
            right_edge = np.append(left_edge[1:], True)
            low, high, owner = low[first] - ~left_edge, high[last] + ~right_edge, owner[first]
            known = ~left_edge & ~right_edge
            inside, m = owner[1:] == owner[:-1], len(name)
        # half of all names may only begin a pair, the others only end one
        ends = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.append(inside & ~ends[:-1] & ends[1:], False)
        second = np.append(False, pair[:-1])
        after = np.append(inside, False)
        before = np.append(False, inside)
        # a symbol that stays alone depends on the neighbour it might have joined
        alone = ~pair & ~second
        new_low, new_high, new_known = low.copy(), high.copy(), known.copy()
        back, on = alone & ends, alone & ~ends
        new_low[back & before] = low[np.flatnonzero(back & before) - 1]
        new_high[on & after] = high[np.flatnonzero(on & after) + 1]
        new_known[back] &= before[back] & np.append(False, known[:-1])[back]
        new_known[on] &= after[on] & np.append(known[1:], False)[on]
        i = np.flatnonzero(pair)
        new_high[i] = high[i + 1]
        new_known[i] &= known[i + 1]
        new_name = name.copy()
        new_name[i] = mix(name[i] * PAIR + name[i + 1])
        keep = ~second
        name, owner, low, high, known = new_name[keep], owner[keep], new_low[keep], new_high[keep], new_known[keep]
        good = known & (high - low <= longest)
        if not good.any():
            return
        yield name[good], low[good], high[good]


class Spans:
    """Numbers for any span of a word sequence, equal for equal words."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
        self.back = powers(INVERSE, len(words) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def anchors(words: np.ndarray, text: np.ndarray, window: int, spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, name, place) for every window of ``window`` words within a text: one
    symbol that the words of the window determine, named by all words that matter
    for it. It is of the highest level that has any; of several, a hash decides, so
    that neighbouring windows mostly agree. Equal windows have equal anchors at
    equal distance."""
    starts = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:]) if len(text) >= window else np.empty(0, np.int64)
    name, place = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    todo = np.arange(len(starts))
    for _, low, high in reversed(list(levels(words, text, window))):
        if not len(todo):
            break
        names = spans(low, high)
        first = np.searchsorted(low, starts[todo])
        end = np.searchsorted(high, starts[todo] + window, side="right")
        fits = end > first
        first, end, at = first[fits], end[fits], todo[fits]
        if len(at):
            # smallest name in [first, end): minima of blocks of 1, 2, 4, ... symbols
            order = np.argsort(names, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            best, block = np.full(len(at), len(order)), 1
            size = end - first
            while block <= size.max():
                now = (size >= block) & (size < 2 * block)
                best[now] = np.minimum(rank[first[now]], rank[end[now] - block])
                rank = np.minimum(rank, np.append(rank[block:], np.full(min(block, len(rank)), len(order))))
                block *= 2
            name[at], place[at] = names[order[best]], low[order[best]]
        todo = todo[~fits]
    return starts, name, place
