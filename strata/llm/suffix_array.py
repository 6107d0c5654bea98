"""Suffix arrays by induced sorting, with permuted common prefixes.

The arrays are built for one block of text inside a task. Suffixes are
classified as smaller or larger than their successor, the leftmost smaller ones
are sorted, and two scans over the first-letter buckets induce the order of all
others. Both scans take whole buckets at a time, so the work is linear and runs
in numpy.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that follows it."""
    n = len(text)
    rises = np.r_[text[:-1] < text[1:], True]
    turn = np.where(np.r_[text[:-1] != text[1:], True], np.arange(n), n)
    return rises[np.minimum.accumulate(turn[::-1])[::-1]]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the leftmost smaller ones."""
    count = np.bincount(text)
    end = np.cumsum(count)
    order = np.full(len(text), -1, np.int64)
    letters = np.flatnonzero(count).tolist()

    seed_letter = text[seeds]
    seeds = seeds[np.argsort(seed_letter, kind="stable")]
    seed_end = np.cumsum(np.bincount(seed_letter, minlength=len(count)))
    place = end - count

    def deal(found: np.ndarray, step: int) -> None:
        letter = text[found]
        by = np.argsort(letter, kind="stable")
        letter = letter[by]
        first = np.flatnonzero(np.r_[True, letter[1:] != letter[:-1]])
        size = np.diff(np.r_[first, len(letter)])
        within = np.arange(len(letter)) - np.repeat(first, size)
        order[place[letter] + (within if step > 0 else -1 - within)] = found[by]
        place[letter[first]] += step * size

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[smaller[previous] == kind]

    for c in letters:
        done = end[c] - count[c]
        while done < place[c]:
            wave, done = order[done:place[c]], place[c]
            if len(found := before(wave, False)):
                deal(found, 1)
        if len(found := before(seeds[seed_end[c - 1] if c else 0:seed_end[c]], False)):
            deal(found, 1)
    larger_end, place = place, end.copy()
    order[0], place[0] = len(text) - 1, 0
    for c in reversed(letters[1:]):
        done = end[c]
        while done > place[c]:
            wave, done = order[place[c]:done][::-1], place[c]
            if len(found := before(wave, True)):
                deal(found, -1)
        if len(found := before(order[end[c] - count[c]:larger_end[c]][::-1], True)):
            deal(found, -1)
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost smaller suffixes, equal ones alike."""
    size = np.diff(np.r_[leftmost, len(text) - 1])
    number = np.zeros(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    at = number[by]
    a, b = by[:-1], by[1:]
    same = size[at[:-1]] == size[at[1:]]
    live = np.flatnonzero(same)
    step = 0
    while len(live):
        equal = text[a[live] + step] == text[b[live] + step]
        same[live[~equal]] = False
        live = live[equal]
        live = live[size[at[live]] > step]
        step += 1
    rank = np.empty(len(leftmost), np.int64)
    start = np.where(np.r_[True, ~same], np.arange(len(by)), 0)
    rank[at] = np.maximum.accumulate(start)
    return rank


def _sort_names(rank: np.ndarray, span: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, each name joined with a later one.

    ``rank`` orders runs of ``span`` names; the function calls itself with runs of
    twice that length until all differ or they cover ``depth`` letters. A name
    covers two letters at least.
    """
    live = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    if not len(live) or 2 * span > 2 * depth:
        return rank
    later = np.where(live + span < len(rank), rank[np.minimum(live + span, len(rank) - 1)] + 1, 0)
    key = rank[live] * (len(rank) + 1) + later
    by = np.argsort(key)
    live, key, group = live[by], key[by], rank[live[by]]
    first = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], np.arange(len(by)), 0))
    place = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], np.arange(len(by)), 0))
    rank = rank.copy()
    rank[live] = group + place - first
    return _sort_names(rank, 2 * span, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first ``depth`` letters at least.

    ``text`` holds unsigned numbers and ends in its only 0.
    """
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, np.array([len(text) - 1]))
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost)
    names = _names(text, leftmost, order[is_leftmost[order]])
    return _induce(text, smaller, leftmost[np.argsort(_sort_names(names, 1, depth), kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, fresh: np.ndarray, most: int) -> np.ndarray:
    """For each start, the letters its suffix shares with the one sorted before it.

    Where both suffixes follow the same letter, the count is one less than that of
    the start before, so only the other starts and the ``fresh`` ones are compared,
    over ``most`` letters. Counts of ``most`` and those taken from them are lower
    bounds.
    """
    n = len(text)
    ahead = np.empty(n, np.int64)
    ahead[order[1:]] = order[:-1]
    ahead[order[0]] = n - 1
    compared = np.r_[True, text[:-1] != text[ahead[1:] - 1]] | (ahead == 0)
    compared[fresh] = True
    start = np.flatnonzero(compared)
    padded = np.r_[text.astype(np.uint16), np.zeros(most + 4, np.uint16)]
    four = np.ndarray(len(padded) - 3, np.uint64, padded, strides=(2,))
    shared = np.zeros(n, np.int64)
    live, a, b = start, start, ahead[start]
    for step in range(0, most, 4):
        differ = four[a + step] ^ four[b + step]
        equal = differ == 0
        lowest = differ[~equal]
        lowest &= ~lowest + np.uint64(1)
        shared[live[~equal]] = np.bitwise_count(lowest - np.uint64(1)) // 16 + np.int64(step)
        live, a, b = live[equal], a[equal], b[equal]
        if not len(live):
            break
        inside = np.maximum(a, b) + step + 4 < n
        shared[live[~inside]] = step + 4
        live, a, b = live[inside], a[inside], b[inside]
    shared[live] = most
    base = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return shared[base] - (np.arange(n) - base)
