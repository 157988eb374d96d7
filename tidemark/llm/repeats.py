"""Substring deduplication by seed and extend.

A window of 35 words is a repeat if its words also begin anywhere else. Winnowing gives each window an
anchor, the least hash of its eight-word sequences, so equal windows have equal anchors at the same
place. Neighbouring windows with a common anchor travel together: the anchor and the 64-bit hash of each
window, one row for the stretch. Each of these hashes stands for one way to extend the anchor: so many
words to the left, the rest of the 35 to the right. Where an anchor meets others, all extensions are
compared at once, and neighbouring ones that match are united to maximal ranges.

Stretches that are equal within a task's batch travel as one row with all their places, so a passage
that very many documents share is a few rows per task. An anchor with more surroundings or places than a
task should hold is passed on: copies within a batch are repeats as they stand, and of the rest each
window is counted in a second aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import byte_texts, pieces
from tidemark.session import materialized

WINDOW, SEED_WORDS = 35, 8
#: An odd factor for rolling hashes and its inverse, both modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
PLACE = np.dtype([("row", "<i8"), ("start", "<i4")])
#: A window's hash travels whole: a common phrase is the anchor of millions of different windows.
HASH = np.dtype("<i8")


class WordHashes(dict):
    """A 64-bit hash of each word; at most ``remember`` words are kept at once."""

    def __init__(self, remember: int = 200_000):
        super().__init__()
        self.remember = remember

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remember:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _least_places(values: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the least of the next ``span`` values stands; the first among equals."""
    place, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = place[:-step], place[step:]
        place, size = np.where(values[left] <= values[right], left, right), size + step
    return place


def stretches(hashes: np.ndarray, ends: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with a common anchor, over the word hashes of several documents
    that end at ``ends``: document, first window's place in it, number of windows, anchor hash, the
    stretch's hash, and the hashes of all windows in order."""
    n = len(hashes)
    if n < window:
        return tuple(np.zeros(0, dtype=t) for t in (int, int, int, np.uint64, np.uint64, np.uint64))
    inverse = _powers(INVERSE, n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(FACTOR, n), dtype=np.uint64)])
    sequence = lambda length: _mixed((sums[length:] - sums[:-length]) * inverse[:n - length + 1])
    seeds = sequence(seed)
    anchor = _least_places(seeds, window - seed + 1)
    document = np.searchsorted(ends, np.arange(n - window + 1), side="right")
    valid = np.arange(n - window + 1) + window <= ends[document]
    starts = np.flatnonzero(valid)
    anchor, document = anchor[starts], document[starts]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    counts = np.diff([*first, len(starts)])
    begin = starts[first]
    words = counts + window - 1
    content = _mixed((sums[begin + words] - sums[begin]) * inverse[begin])
    content = _mixed(content ^ (words * 64 + anchor[first] - begin).astype(np.uint64))
    owner = document[first]
    begins = np.concatenate([[0], ends[:-1]])
    return owner, begin - begins[owner], counts, seeds[anchor[first]], content, sequence(window)[starts]


def _binary_rows(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _seeds(rows: DataFrame, window: int, seed: int) -> DataFrame:
    """Each distinct stretch of a batch: its anchor, its windows' hashes and its places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in pieces(batches, "text", 6 << 20):
            split = [t.split() for t in byte_texts(batch.column("text"))]
            ends = np.cumsum([len(words) for words in split])
            hashes = np.fromiter((known[w] for words in split for w in words), dtype=np.uint64, count=int(ends[-1]))
            owner, begin, counts, anchor, content, windows = stretches(hashes, ends, window, seed)
            if not len(owner):
                continue
            places = np.empty(len(owner), dtype=PLACE)
            places["row"], places["start"] = batch.column("row_key").to_numpy()[owner], begin
            order = np.lexsort((content, anchor))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(content[order]) != 0)
            one = order[new]  # of each distinct stretch
            firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            taken = np.repeat(firsts[one], counts[one]) + _counting(counts[one])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[one].view(np.int64)), _binary_rows(windows[taken].view(HASH), counts[one] * HASH.itemsize),
                 _binary_rows(places[order], np.diff([*np.flatnonzero(new), len(order)]) * PLACE.itemsize)],
                names=["anchor", "windows", "places"])

    return rows.mapInArrow(cut, "anchor long, windows binary, places binary")


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs of the given sizes."""
    total = int(sizes.sum())
    return np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of stretches: the row and hash of each window, and its number within the stretch."""
    windows = table.column("windows").to_pylist()
    sizes = np.array([len(w) // HASH.itemsize for w in windows])
    return np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(b"".join(windows), dtype=HASH), _counting(sizes)


def _at_places(table: pa.Table, stretch: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Move word ranges of stretches to each place where the stretch stands: range number, row, start, end."""
    places = [np.frombuffer(p, dtype=PLACE) for p in table.column("places").to_pylist()]
    sizes = np.array([len(p) for p in places])
    joined = np.concatenate(places)
    which = np.repeat(np.arange(len(stretch)), sizes[stretch])
    taken = joined[np.repeat((np.cumsum(sizes) - sizes)[stretch], sizes[stretch]) + _counting(sizes[stretch])]
    return which, taken["row"], taken["start"] + start[which], taken["start"] + end[which]


def _extended(seeds: DataFrame, window: int, limit: int, max_bytes: int) -> DataFrame:
    """Word ranges (row_key, start, end) of repeated windows. Windows of anchors with over ``limit``
    different stretches or ``max_bytes`` come back undecided, one by one, with anchor and hash; without
    a row, such a window is known to be repeated."""
    names = ["row_key", "start", "end", "anchor", "window"]

    def ranges(table: pa.Table) -> pa.RecordBatch:
        """Decide whole anchors."""
        anchor = table.column("anchor").to_numpy()
        several = np.array([len(p) > PLACE.itemsize for p in table.column("places").to_pylist()])
        same = np.diff(anchor) == 0
        table = table.take(pa.array(np.flatnonzero(several | np.append(same, False) | np.insert(same, 0, False))))
        if not table.num_rows:
            return rows(*[np.zeros(0, dtype=np.int64)] * 3)
        anchor = table.column("anchor").to_numpy()
        several = np.array([len(p) > PLACE.itemsize for p in table.column("places").to_pylist()])
        group = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
        stretch, value, number = _windows(table)
        order = np.lexsort((value, group[stretch]))
        equal = (np.diff(value[order]) == 0) & (np.diff(group[stretch][order]) == 0)
        repeated = several[stretch]
        repeated[order[1:][equal]] = True
        repeated[order[:-1][equal]] = True
        stretch, number = stretch[repeated], number[repeated]
        new = np.flatnonzero((np.diff(stretch, prepend=-1) != 0) | (np.diff(number, prepend=-2) != 1))
        last = np.append(new[1:], len(stretch)) - 1
        _, row, start, end = _at_places(table, stretch[new], number[new], number[last] + window) if len(new) else (0, *[np.zeros(0)] * 3)
        return rows(row, start, end)

    def rows(row, start, end, anchor=None, value=None) -> pa.RecordBatch:
        size = len(next(x for x in (row, value) if x is not None))
        return pa.RecordBatch.from_arrays(
            [pa.nulls(size, t) if x is None else pa.array(np.asarray(x, dtype=t.to_pandas_dtype())) for x, t in
             zip((row, start, end, anchor, value), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))], names=names)

    def undecided(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in pieces(table.to_batches(), "places", 4 << 20):
            copied = np.array([len(p) > PLACE.itemsize for p in part.column("places").to_pylist()])
            stretch, value, number = _windows(part)
            anchor, lone = part.column("anchor").to_numpy()[stretch], ~copied[stretch]
            _, row, start, end = _at_places(part, stretch[lone], number[lone], number[lone] + window)
            yield rows(row, start, end, anchor[lone], value[lone])
            if copied.any():
                whole = np.flatnonzero(copied)
                _, row, start, end = _at_places(part, whole, np.zeros_like(whole), np.bincount(stretch)[whole] + window - 1)
                yield rows(row, start, end)
                yield rows(None, None, None, anchor[~lone], value[~lone])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            anchor = table.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # its last anchor may go on in the next batch
            if passing is not None:
                end = int(np.searchsorted(anchor, passing, side="right"))
                if end:
                    yield from undecided(table.slice(0, end))
                last, passing = max(last, end), passing if end == len(anchor) else None
                if last > end:
                    yield ranges(table.slice(end, last - end))
            elif last:
                yield ranges(table.slice(0, last))
            held = table.slice(last)
            if held.num_rows > limit or held.nbytes > max_bytes:
                passing = anchor[-1]
                yield from undecided(held)
                held = None
        if held is not None and held.num_rows:
            yield from undecided(held) if passing is not None else [ranges(held)]

    return (seeds.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(extend, "row_key long, start int, end int, anchor long, window long"))


def repeated_ranges(rows: DataFrame, window: int = WINDOW, seed: int = SEED_WORDS, limit: int = 100_000,
                    max_bytes: int = 16 << 20) -> DataFrame:
    """For ``rows`` (row_key, text), the word ranges covered by repeated windows, as (row_key, ranges);
    ranges may touch or overlap. A task compares at most ``limit`` stretches or ``max_bytes`` of one anchor
    by itself; the result is the same for any bounds."""
    found = materialized(_extended(_seeds(rows, window, seed), window, limit, max_bytes), "repeats", "ranges")
    open_windows = found.where("anchor IS NOT NULL")
    ranges = found.where("anchor IS NULL").select("row_key", "start", "end")
    if not open_windows.isEmpty():
        times = F.sum(F.when(F.col("row_key").isNull(), 2).otherwise(1))
        repeated = materialized(open_windows.groupBy("anchor", "window").agg(times.alias("n")).where("n > 1"), "repeats", "windows")
        ranges = ranges.union(open_windows.where("row_key IS NOT NULL").join(repeated, ["anchor", "window"])
                              .select("row_key", "start", "end"))
    return ranges.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) every word covered by a window of ``window`` words
    that also begins anywhere else in the input, the same document included.

    Returns doc_id, ``text`` (the kept words joined by single spaces), ``n_words`` and ``n_removed``. Null
    texts have no words. Rows that repeat both doc_id and text are copies of each other, like any others.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    joined = keyed.join(repeated_ranges(keyed.select("row_key", "text"), window), "row_key", "left").select("doc_id", "text", "ranges")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, sizes, removed = [], [], []
            for text, ranges in zip(byte_texts(batch.column("text")), batch.column("ranges").to_pylist()):
                words = text.split()
                sizes.append(len(words))
                if ranges:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, [r["start"] for r in ranges], 1)
                    np.add.at(change, [r["end"] for r in ranges], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                texts.append(b" ".join(words))
                removed.append(sizes[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(keep, T.StructType([joined.schema["doc_id"], T.StructField("text", T.StringType()),
                                                 T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document the number of words, of removed words, and a digest of what is kept."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
