"""Packing sizes into as few bins as possible: bin completion with branch and bound.

A packing problem is given as the number of items of each size, so its cost follows the number of different
sizes and not that of the items. A packing is a list of (filling, bins): a filling is the (size, copies) pairs
of one bin, and so many bins are filled alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

#: Of the partial packings that the search meets, one in so many is finished by best fit.
FINISHED_EVERY = 16

Filling = tuple[tuple[int, int], ...]


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins: the bound of Martello and Toth.

    Items over half a bin each need one of their own. Those down to some size can only share with them what
    they leave free; items of `counts` that are still smaller are left out of that sum.
    """
    sizes, half = np.arange(len(counts)), capacity // 2
    items, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    least = np.arange(1, half + 1)  # the smallest size that counts
    large = items[-1] - items[half]
    sharing = items[capacity - least] - items[half]
    free = sharing * capacity - (volume[capacity - least] - volume[half])
    more = volume[half] - volume[least - 1] - free
    return int(large + max(0, int((-(-more // capacity)).max(initial=0))))


def best_fit(counts: list[int], capacity: int) -> list[tuple[Filling, int]]:
    """Items in descending order, each in the bin that it fills best; equal bins are handled together."""
    bins: list[list] = [[] for _ in range(capacity + 1)]  # by free space
    free = 0  # bit n is set while there are bins with n free
    for size in range(capacity, 0, -1):
        left = counts[size]
        while left:
            if above := free >> size:
                space = size + (above & -above).bit_length() - 1
                filling, alike = bins[space].pop()
                if not bins[space]:
                    free ^= 1 << space
            else:
                space, filling, alike = capacity, (), left
            copies = min(space // size, left)
            used = min(alike, left // copies)
            if alike > used and filling:
                bins[space].append((filling, alike - used))
                free |= 1 << space
            left -= used * copies
            space -= copies * size
            bins[space].append(((*filling, (size, copies)), used))
            free |= 1 << space
    return [group for groups in bins for group in groups]


def _sums(sizes: list[int], counts: list[int], most: int) -> list[int]:
    """For each position, the sums up to `most` that the items from there on can make, as bits."""
    out, limit = [1], (1 << most + 1) - 1
    for size in reversed(sizes):
        sums, copies, step = out[-1], min(counts[size], most // size), 1
        while copies:
            step = min(step, copies)
            sums |= sums << size * step & limit
            copies, step = copies - step, step * 2
        out.append(sums)
    return out[::-1]


def _dominated(filling: Filling, counts: list[int], waste: int, sizes_left: int) -> bool:
    """Whether some of the filling's items could give way to one larger item, or to one as large as all of them."""
    sums, several = 1, 0  # of any of the items, and of two or more
    for size, copies in filling:
        for _ in range(copies):
            several |= several << size | (sums & ~1) << size
            sums |= sums << size
        if counts[size] == copies:
            sizes_left &= ~(1 << size)  # the filling takes all of them
    larger, sums = 0, sums & ~1
    for more in range(1, waste + 1):
        larger |= sums << more
    return bool((several | larger) & sizes_left)


def fillings(counts: list[int], space: int, waste: int) -> Iterator[Filling]:
    """Undominated ways to fill a space with at most `waste` left free; the fullest come first."""
    sizes = [s for s in range(min(space, len(counts) - 1), 0, -1) if counts[s]]
    sums, sizes_left = _sums(sizes, counts, space), sum(1 << s for s in sizes)

    def exactly(at: int, left: int) -> Iterator[Filling]:
        if not left:
            yield ()
            return
        for k in range(at, len(sizes)):
            if not sums[k] >> left & 1:
                return
            size = sizes[k]
            for copies in range(min(counts[size], left // size), 0, -1):
                rest = left - copies * size
                if sums[k + 1] >> rest & 1:
                    for others in exactly(k + 1, rest):
                        yield (size, copies), *others

    for free in range(min(waste, space) + 1):
        if sums[0] >> space - free & 1:
            for filling in exactly(0, space - free):
                if not _dominated(filling, counts, free, sizes_left):
                    yield filling


def _branches(counts: list[int], capacity: int, waste: int) -> Iterator[tuple[Filling, int]]:
    """Fillings around the largest item, each for as many bins as possible and for one."""
    largest = max(s for s, n in enumerate(counts) if n)
    counts = counts.copy()
    counts[largest] -= 1
    for others in fillings(counts, capacity - largest, waste):
        copies = dict(others)
        copies[largest] = copies.get(largest, 0) + 1
        filling = tuple(copies.items())
        alike = min((counts[s] + (s == largest)) // n for s, n in filling)
        yield filling, alike
        if alike > 1:
            yield filling, 1


def pack_sizes(counts: list[int], capacity: int, effort: int = 5000) -> list[tuple[Filling, int]]:
    """Pack `counts[size]` items of each size up to `capacity` into bins, as few as can be found.

    The best-fit packing is the first incumbent. While it has more bins than the lower bound, the search
    completes bins around the largest item left, finishes partial packings by best fit, and gives up
    branches that waste more than a better packing may. It ends with a proven optimum, or with the incumbent
    after `effort` completed bins.
    """
    number = lambda packing: sum(n for _, n in packing)
    volume = sum(s * n for s, n in enumerate(counts))
    best = best_fit(counts, capacity)
    fewest, bound = number(best), least_bins(np.array(counts, np.int64), capacity)
    # Of each level: items left, packing so far, its bins, what they waste, branches tried. Only the last level
    # holds its branches; on the way back they are made again.
    levels = [[counts, [], 0, 0, 0]] if fewest > bound else []
    branches = None
    while levels and fewest > bound and effort:
        counts, packing, bins, wasted, tried = levels[-1]
        spare = (fewest - 1) * capacity - volume - wasted
        branches = branches or islice(_branches(counts, capacity, spare), tried, None)
        filling, alike = next(branches, (None, 0))
        levels[-1][-1] += 1
        free = capacity - sum(s * n for s, n in filling or ())
        if filling is None or free > spare:  # the next ones waste as much or more
            levels.pop()
            branches = None
            continue
        if free * alike > spare:
            continue
        effort -= 1
        left = counts.copy()
        for size, copies in filling:
            left[size] -= copies * alike
        packing, bins = [*packing, (filling, alike)], bins + alike
        if effort % FINISHED_EVERY == 0 or not any(left):
            rest = best_fit(left, capacity)
            if bins + number(rest) < fewest:
                best, fewest = packing + rest, bins + number(rest)
        if bins + least_bins(np.array(left, np.int64), capacity) < fewest and any(left):
            levels.append([left, packing, bins, wasted + free * alike, 0])
            branches = None
    return best
