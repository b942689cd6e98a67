"""A run-length index of short strings, for finding long matches in repetitive text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Two suffixes differ within this many bytes, as strings are distinct and shorter than half of it.
_LONGEST = 200


def end_to_end(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in one array, and the bounds of the strings in it."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class RunLengthIndex:
    """The run-compressed Burrows-Wheeler transform of distinct UTF-8 strings of under 128 bytes.

    It keeps the runs, the text position at both ends of every run, and for the rows of equal
    windows their smallest owner. Owners are integers given per string.
    """

    def __init__(self, strings: pa.LargeBinaryArray, owners: np.ndarray, window: int):
        self.window = window
        data, bounds = end_to_end(strings)
        lengths = np.diff(bounds) + 1
        n = len(data) + len(strings)
        # No UTF-8 text holds 0xFF, so no byte becomes 0; that ends a string and sorts before all bytes.
        inside = np.ones(n, bool)
        inside[bounds[1:] + np.arange(len(strings))] = False
        self.text = np.zeros(n + window + 7, np.uint8)
        self.text[:n][inside] = data + np.uint8(1)
        self.ahead = np.lib.stride_tricks.sliding_window_view(self.text, window)
        order, windows = self._sorted(n)
        before = self.text[order - 1]
        before[order == 0] = 0
        self.starts = np.flatnonzero(np.diff(before, prepend=before[0] ^ 1))
        ends = self.ends = np.append(self.starts[1:], n)
        letters = before[self.starts]
        self.letters = letters.astype(np.int64)
        self.sampled = order[self.starts], order[ends - 1]
        self.row_runs = np.repeat(np.arange(len(ends), dtype=np.int32), ends - self.starts)
        by_letter = np.argsort(letters, kind="stable")
        sizes = (ends - self.starts)[by_letter]
        self.mapped = np.empty_like(self.starts)
        self.mapped[by_letter] = np.cumsum(sizes) - sizes
        self.lettered = self.letters[by_letter] * len(by_letter) + by_letter
        windows = windows[order]
        sets = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        smallest = np.minimum.reduceat(np.repeat(owners, lengths)[order], sets)
        self.row_owners = np.repeat(smallest, np.diff(sets, append=n))

    def _sorted(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and per position a number that equal windows share.

        Suffixes are sorted by twice as many bytes each time, and only those that are still tied.
        """
        codes = np.cumsum(np.bincount(self.text, minlength=256) > 0, dtype=np.uint64)
        coded, width = codes[self.text], int(codes[-1]).bit_length()
        bits = np.uint64(n.bit_length())
        size, windows = min(8, (64 - n.bit_length()) // width), None
        key = np.zeros(n, np.uint64)
        for i in range(size):
            key = key << np.uint64(width) | coded[i:n + i]
        order, tied = np.arange(n), np.arange(n)
        # A suffix ranks as the first row of those it is tied with, from 1; there is nothing behind the last one.
        rank = np.zeros(n + _LONGEST, np.uint64)
        while True:
            places, key = self._order(key)
            places = order[tied][places]
            order[tied] = places
            first = np.append(True, key[1:] != key[:-1])
            rank[places] = np.repeat(tied[first] + 1, np.diff(np.flatnonzero(first), append=len(key)))
            tied = tied[~(first & np.append(first[1:], True))]
            if windows is None and (2 * size >= self.window or not len(tied)):
                beyond = self.window - size
                windows = rank[:n] << bits | rank[beyond:n + beyond]
            if not len(tied) or size >= _LONGEST:
                return order, windows
            places = order[tied]
            key = rank[places] << bits | rank[places + size]
            size *= 2

    @staticmethod
    def _order(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of sorted keys, and these; places sort along in the keys' free bits where these suffice."""
        bits = np.uint64(len(key).bit_length())
        if key.max() >> (np.uint64(64) - bits):
            places = np.argsort(key)
            return places, key[places]
        placed = np.sort(key << bits | np.arange(len(key), dtype=np.uint64))
        return (placed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), placed >> bits

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from the text positions a and b on are equal, ``most`` at most."""
        differ = self.ahead[a] != self.ahead[b]
        return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), self.window), most)

    def window_owners(self, strings: pa.LargeBinaryArray) -> np.ndarray:
        """A row per string with, for each of its windows, the smallest owner of an equal one in the index.

        Windows that the index lacks, and places past a string's last window, hold the largest integer.

        All strings stream through the index together, from their last byte to their first.
        Where the followed text has another byte, the nearest rows before and after with the
        right one are tried, and the one with the longer common text is followed from there.
        That gives the matching statistics: the longest match from every byte on, up to a window.
        """
        data, bounds = end_to_end(strings)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        width, runs = int(lengths.max()), len(self.starts)
        begin = bounds[order]
        active = np.searchsorted(-lengths[order], -np.arange(width), side="left")
        row, place, length = (np.zeros(len(strings), np.int64) for _ in range(3))
        place += self.sampled[0][0]
        found = np.full((len(strings), max(1, width - self.window + 1)), np.iinfo(np.int64).max)
        for at in range(width - 1, -1, -1):
            k = active[at]
            letter = data[begin[:k] + at].astype(np.int64) + 1
            run = self.row_runs[row[:k]]
            i = np.flatnonzero(self.letters[run] != letter)
            if len(i):
                after = np.searchsorted(self.lettered, letter[i] * runs + run[i])
                options = []
                for option, sample in ((np.minimum(after, runs - 1), 0), (np.maximum(after - 1, 0), 1)):
                    other = self.lettered[option]
                    sampled = self.sampled[sample][other % runs]
                    common = np.where(other // runs == letter[i], self._common(place[i], sampled, length[i]), -1)
                    options.append((common, other % runs, sampled))
                later = options[0][0] >= options[1][0]
                length[i], run[i], place[i] = (np.where(later, a, b) for a, b in zip(*options))
                row[i] = np.where(later, self.starts[run[i]], self.ends[run[i]] - 1)
            row[:k] += self.mapped[run] - self.starts[run]
            place[:k] -= 1
            length[:k] = np.minimum(length[:k] + 1, self.window)
            if at < found.shape[1]:
                full = np.flatnonzero(length[:k] >= self.window)
                found[full, at] = self.row_owners[row[full]]
        owners = np.empty_like(found)
        owners[order] = found
        return owners
