"""Meeting places for passages that repeat anywhere in a corpus.

Documents lie in blocks of a few megabytes. Every window of symbols (bytes or words) has an
anchor: the gram in it with the smallest hash. Equal windows have equal anchors, so windows
only need to be compared with those of the same anchor, and neighbouring windows mostly share
one, so there are few anchors to send around.

Blocks ask, buckets answer. A block sends each distinct thing once to the bucket that its anchor
belongs to, and gets back an answer in the order it asked. However many documents hold a
passage, a bucket hears of it once per block, and the documents take no part in that exchange.

At both ends of a common passage every document goes on differently around the same anchor. Such
crowded anchors are split up: each of their windows gets an anchor of its own, the hash of the
whole window, so equal windows still meet but the crowd spreads over all buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidewater.functions.columns import free_name

BLOCK_BYTES = 2 << 20
#: Blocks per bucket.
BLOCKS_PER_BUCKET = 6
#: An anchor with more different runs than this, not counting one per block, is crowded.
CROWD_RUNS = 4096
#: Values whose windows are looked at together.
PIECE = 1 << 14
MESSAGE = "bucket int, block int, step int, data binary"

_MULTIPLIER = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 30) - 1)


def in_blocks(docs: DataFrame) -> tuple[GroupedData, int]:
    """The documents grouped by block, and the number of buckets that suits their size."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")
    name = free_name(docs, "block")
    return docs.withColumn(name, block).groupBy(name), blocks // BLOCKS_PER_BUCKET + 1


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every ``size`` consecutive values, from hashes of 1, 2, 4... values."""
    if len(values) < size:
        return values[:0]
    hashes, length = values[:0], 0
    part, width = values, 1
    while True:
        factor = np.uint64(pow(_MULTIPLIER, width, 1 << 64))
        if size & width:
            if length:
                hashes = hashes[:len(part) - length] * factor
                hashes += part[length:]
            else:
                hashes = part
            length += width
        if 2 * width > size:
            break
        longer = part[:-width] * factor
        longer += part[width:]
        part, width = longer, 2 * width
    hashes = hashes[:len(values) - size + 1]
    mixed = hashes >> np.uint64(32)
    mixed ^= hashes
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


@dataclass
class Runs:
    """Stretches of windows with one anchor: first and last window start, and the anchor's hash.

    ``grams`` has the hash of the gram at every place, and ``steps`` where grams that cover a window start in it.
    """
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    grams: np.ndarray
    steps: list[int]

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for step in self.steps:
            hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_MULTIPLIER) + self.grams[starts + step]
        return (hashes ^ hashes >> np.uint64(32)) * np.uint64(_MULTIPLIER)


def anchored_runs(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all windows inside documents; document i holds values bounds[i] to bounds[i+1].

    The values are taken in pieces that fit a processor's cache.
    """
    fits = np.diff(bounds) >= window
    inside = np.zeros(len(values) + 1, np.int8)
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, bounds[1:][fits] - window + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8).view(bool)
    hashes = np.zeros(max(0, len(values) - gram + 1), np.uint64)
    none = np.zeros(0, np.int64)
    firsts, lasts, places, start, place = [none], [none], [none], -1, -1
    for a in range(0, len(values) - window + 1, PIECE):
        own = gram_hashes(values[a:a + PIECE + window - 1], gram)
        hashes[a:a + len(own)] = own
        least = own & ~_PLACE
        least |= np.arange(len(own), dtype=np.uint64)
        size, width = 1, window - gram + 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        starts = np.flatnonzero(inside[a:a + len(least)])
        if len(starts):
            found = (least[starts] & _PLACE).astype(np.int64) + a
            new = np.flatnonzero(np.append(found[0] != place, found[1:] != found[:-1]))
            starts += a
            firsts.append(starts[new])
            lasts.append(np.append(start, starts)[new])
            places.append(found[new])
            start, place = starts[-1], found[-1]
    first = np.concatenate(firsts)
    # Each run's last window comes before the next run's first.
    last = np.append(np.concatenate(lasts)[1:], start)[:len(first)]
    # Smallest hashes crowd at the low end; one more product spreads them over all buckets.
    anchors = hashes[np.concatenate(places)] * np.uint64(_MULTIPLIER)
    return Runs(first, last, anchors, hashes, [*range(0, window - gram, gram), window - gram])


def buckets_of(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets hold ranges of anchors, so sorted anchors have sorted buckets."""
    return ((anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def messages(block: int, step: int, places: list[int], data: list[bytes]) -> pa.Table:
    n = len(places)
    return pa.table({"bucket": pa.array(places, pa.int32()), "block": pa.array([block] * n, pa.int32()),
                     "step": pa.array([step] * n, pa.int32()), "data": pa.array(data, pa.binary())})


def ask_anchors(runs: Runs, block: int, buckets: int) -> pa.Table:
    """The block's distinct anchors by bucket, 32 bits each beside what the bucket implies.

    Then a byte for each: the bit length of how many different runs it has beyond the first.
    """
    anchors, place, count = np.unique(runs.anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[place] > 1)
    ends = runs.window_hashes(runs.first[several]) * np.uint64(3) + runs.window_hashes(runs.last[several])
    different = several[np.unique(ends, return_index=True)[1]]
    more = np.maximum(np.bincount(place[different], minlength=len(anchors)) - 1, 0)
    lengths = np.frexp(more)[1].astype(np.uint8)
    cuts = np.searchsorted(buckets_of(anchors, buckets), np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(cuts))
    return messages(block, 0, filled.tolist(), [anchors[cuts[b]:cuts[b + 1]].astype("<u4").tobytes() +
                                                lengths[cuts[b]:cuts[b + 1]].tobytes() for b in filled])


def answer_anchors(asked: pa.Table) -> pa.Table:
    """Per asked anchor one bit, whether another block asked for it as well, and then one, whether it is crowded."""
    buffers = [data.as_buffer() for data in asked["data"]]
    lists = [np.frombuffer(buffer, "<u4", buffer.size // 5) for buffer in buffers]
    ordered = np.sort(np.concatenate(lists))
    alone = np.append(ordered[1:] != ordered[:-1], True)
    places = [np.searchsorted(ordered, anchors) for anchors in lists]
    runs = np.zeros(len(ordered), np.int64)
    for first, buffer in zip(places, buffers):
        lengths = np.frombuffer(buffer, np.uint8, len(first), 4 * len(first))
        several = np.flatnonzero(lengths)
        np.add.at(runs, first[several], np.int64(1) << lengths[several].astype(np.int64) - 1)
    answers = [np.packbits(~alone[first]).tobytes() + np.packbits(runs[first] > CROWD_RUNS).tobytes() for first in places]
    return asked.set_column(asked.column_names.index("data"), "data", pa.array(answers, pa.binary()))


def repeated_runs(runs: Runs, answers: pa.Table, buckets: int) -> Runs:
    """The runs whose anchor occurs elsewhere, in this block or another one; those of crowded anchors window by window."""
    anchors, place, count = np.unique(runs.anchor, return_inverse=True, return_counts=True)
    cuts = np.searchsorted(buckets_of(anchors, buckets), np.arange(buckets + 1))
    repeated, crowded = count > 1, np.zeros(len(anchors), bool)
    for bucket, step, data in zip(*(answers[c].to_pylist() for c in ("bucket", "step", "data"))):
        if step == 0:
            a, b = cuts[bucket], cuts[bucket + 1]
            elsewhere, crowd = np.unpackbits(np.frombuffer(data, np.uint8)).astype(bool).reshape(2, -1)[:, :b - a]
            repeated[a:b] |= elsewhere
            crowded[a:b] = crowd
    whole, split = np.flatnonzero((repeated & ~crowded)[place]), np.flatnonzero(crowded[place])
    windows = run_windows(runs.first[split], runs.last[split])
    return Runs(np.append(runs.first[whole], windows), np.append(runs.last[whole], windows),
                np.append(runs.anchor[whole], runs.window_hashes(windows)), runs.grams, runs.steps)


def run_windows(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The starts of all windows of the runs, one run after the other."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def covered(marked: np.ndarray, window: int) -> np.ndarray:
    """Which values lie in a window whose start is marked."""
    total = np.cumsum(marked, dtype=np.int32)
    total[window:] -= total[:-window].copy()
    return total > 0
