"""Word collocations: phrases that occur far more often than their parts would by chance.

Phrases are counted length by length. A phrase of k words can only be frequent if its first and its last
k - 1 words are (the Apriori rule), so each pass counts such phrases alone. Bitmaps of a fixed size, with one
bit for a phrase's hash, tell the tasks which phrases were frequent: they may let a rare phrase through but
never hold back a frequent one. A last pass counts all that they let through by its words, so counts are exact.

Words, phrases and scores stay in Spark's tables; the driver only holds the bitmaps, whatever the corpus.
More than ``max_phrases`` frequent phrases of a length are refused with an error; none is ever left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import byte_texts, pieces
from tidemark.session import materialized

#: No phrase reaches across these; they stand as words of their own until they are encoded as 0.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
BREAKS = bytes.maketrans(SEPARATORS, b"." * len(SEPARATORS))
#: The "word" that counts all words of a language.
ALL_WORDS = b""
PIECE = 4 << 20
#: Bits of a phrase's hash by which it is counted, and those that choose its bit in a bitmap.
KEY_BITS, SLOT_BITS = 40, 26
#: Bits in one row of Spark's bitmap aggregate.
BLOCK = 32_768
#: Odd, so that no bit of a word's hash is lost.
STEP = np.uint64(0x9E3779B97F4A7C15)
RESULT = "lang string, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"


def words_and_breaks(texts: list[bytes]) -> list[bytes]:
    """The lower-cased (A to Z) words of ``texts`` in order, with ``.`` wherever a phrase must end."""
    return b".".join(texts).lower().translate(BREAKS).replace(b".", b" . ").split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in pieces(batches, "text", PIECE):
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), byte_texts(batch.column("text"))):
            texts[lang].append(text)
        for lang, own in texts.items():
            yield lang, words_and_breaks(own)


def _count_words(batches: Iterator[pa.RecordBatch], held: int = 500_000) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def sums() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            own.pop(b".", None)
            own[ALL_WORDS] = own.total()
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(own)).cast(pa.string()), pa.array(own.keys(), pa.binary()),
                                              pa.array(own.values(), pa.int64())], names=["lang", "word", "n"])
        counts.clear()

    for lang, words in _by_language(batches):
        counts[lang].update(words)
        if sum(map(len, counts.values())) > held:
            yield from sums()
    yield from sums()


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) or 1 for w in words), dtype=np.uint64, count=len(words))


def _keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def _bitmap(keys: DataFrame) -> Broadcast:
    """A bitmap with the bits of all ``keys`` set, for the tasks."""
    slots = keys.select(F.shiftright("key", KEY_BITS - SLOT_BITS).alias("slot"))
    blocks = slots.select(F.expr(f"slot div {BLOCK}").alias("block"), (F.col("slot") % BLOCK).alias("bit")).repartition("block")
    found = blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    bitmap = np.zeros((2**SLOT_BITS // BLOCK, BLOCK // 8), dtype=np.uint8)
    for block, bits in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
        bitmap[block] = np.frombuffer(bits, dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def _set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _phrases(hashes: np.ndarray, bitmaps: list[np.ndarray | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 2, 3, ... words, where those start that ``bitmaps`` let through, and their hashes. ``hashes``
    are those of the words, 0 where a phrase must end. Without a bitmap, all phrases pass whose two parts do."""
    at = np.flatnonzero(hashes)
    own = hashes[at]
    for length, bitmap in enumerate(bitmaps, start=2):
        both = np.flatnonzero(np.diff(at) == 1)
        at = at[both]
        own = own[both] * STEP + hashes[at + length - 1]
        if bitmap is not None:
            passed = _set(bitmap, own)
            at, own = at[passed], own[passed]
        yield at, own


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """The language, words, word numbers and word hashes of each encoded piece; number 0 is no word."""
    for batch in batches:
        for row in batch.to_pylist():
            words = row["words"].split(b" ") if row["words"] else []
            ids = np.frombuffer(zstandard.decompress(row["ids"]), dtype="<i4")
            yield row["lang"], [b"", *words], ids, np.append(np.uint64(0), _hashes(row["lang"], words))[ids]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def _encoded(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """The texts as numbers of their frequent words, with these words, by piece."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _by_language(batches):
            words = list(set(found) - {b"."})
            words = [words[i] for i in np.flatnonzero(_set(frequent.value, _hashes(lang, words)))]
            numbers = {word: number for number, word in enumerate(words, start=1)}
            ids = np.fromiter(map(numbers.get, found, repeat(0)), dtype="<i4", count=len(found))
            yield pa.RecordBatch.from_pylist([{"lang": lang, "words": b" ".join(words), "ids": zstandard.compress(ids.tobytes(), 1)}])

    return docs.mapInArrow(encode, "lang string, words binary, ids binary")


def _longer(encoded: DataFrame, bitmaps: list[Broadcast], held: int = 2_000_000) -> DataFrame:
    """Counts, by task and key, of the phrases one word longer than those of the last bitmap."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for _, _, _, hashes in _decoded(batches):
            *_, (_, longest) = _phrases(hashes, [*(b.value for b in bitmaps), None])
            own, n = np.unique(_keys(longest), return_counts=True)
            keys.append(own)
            counts.append(n)
            if sum(map(len, keys)) > held:
                merged = _merged(keys, counts)
                keys, counts = [merged[0]], [merged[1]]
                if len(merged[0]) > held // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, merged)), names=["key", "n"])
                    keys, counts = [], []
        if keys:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(keys, counts))), names=["key", "n"])

    return encoded.mapInArrow(count, "key bigint, n bigint")


def _summed(tables: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(tables).group_by(["lang", "phrase", "length"]).aggregate([("n", "sum")])
    return found.select(["lang", "phrase", "length", "n_sum"]).rename_columns(["lang", "phrase", "length", "n"])


def _spelled(encoded: DataFrame, bitmaps: list[Broadcast], held: int = 1_000_000) -> DataFrame:
    """Counts, by task, of the phrases that all bitmaps let through, told apart by their words."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for lang, words, ids, hashes in _decoded(batches):
            texts, same = pa.array(words, pa.binary()), ids.astype(np.int64)
            for length, (at, _) in enumerate(_phrases(hashes, [b.value for b in bitmaps]), start=2):
                _, first, same[at], n = np.unique(same[at] * len(words) + ids[at + length - 1], return_index=True,
                                                  return_inverse=True, return_counts=True)
                spelled = [texts.take(pa.array(ids[at[first] + word])) for word in range(length)]
                tables.append(pa.table({
                    "lang": pa.repeat(lang, len(n)).cast(pa.string()), "phrase": pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.binary())),
                    "length": pa.repeat(length, len(n)).cast(pa.int32()), "n": pa.array(n, pa.int64())}))
            if sum(map(len, tables)) > held:
                tables = [_summed(tables)]
                if len(tables[0]) > held // 2:
                    yield from tables.pop().to_batches()
        if tables:
            yield from _summed(tables).to_batches()

    return encoded.mapInArrow(spell, "lang string, phrase binary, length int, n bigint")


def _frequent(counts: DataFrame, keys: list[str], min_count: int, max_phrases: int) -> DataFrame | None:
    """The summed counts of at least ``min_count``, written; None if there are none."""
    found = materialized(counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "collocations", "frequent")
    size = found.count()
    if size > max_phrases:
        raise ValueError(f"over {max_phrases} phrases of one length occur {min_count} times or more: raise min_count")
    return found if size else None


def lowest_scores(cuts: DataFrame) -> DataFrame:
    """The lowest ``floor(1000 * a * n / (l * r))`` of each phrase over its cuts, and the earliest such cut's l and r.
    Decimals keep the products exact beyond 64 bits."""
    a, n, left, right = (F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r"))
    scored = cuts.withColumn("over", F.lit(1000) * a * n).withColumn("under", left * right).withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, same_share: int = 100,
                 max_phrases: int = 20_000_000) -> DataFrame:
    """Score the phrases of 2 to ``longest`` words that occur ``min_count`` times or more in one language.

    Returns (lang, phrase, a, l, r, n, score): ``a`` occurrences of the phrase, ``l`` and ``r`` of its two parts
    at the cut that gives the lowest score (the earliest such cut), ``n`` words of the language, and ``score``,
    1000 times how much more often the parts meet than by chance, rounded down. A phrase is left out if one that
    contains it occurs at least ``same_share`` percent as often. Overlapping occurrences all count.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored, and repeated
    rows count each time. Without frequent phrases the result is empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    nothing = docs.sparkSession.createDataFrame([], RESULT)
    words = _frequent(docs.mapInArrow(_count_words, "lang string, word binary, n bigint"), ["lang", "word"], min_count, max_phrases)
    if words is None or longest < 2:
        return nothing

    def word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_hashes(lang, [word]) for lang, word in zip(batch.column("lang").to_pylist(), batch.column("word").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(_keys(np.concatenate([np.zeros(0, np.uint64), *hashes])))], names=["key"])

    encoded = materialized(_encoded(docs, _bitmap(words.mapInArrow(word_keys, "key bigint"))), "collocations", "encoded")
    bitmaps: list[Broadcast] = []
    while len(bitmaps) < longest - 1 and (found := _frequent(_longer(encoded, bitmaps), ["key"], min_count, max_phrases)) is not None:
        bitmaps.append(_bitmap(found))
    if not bitmaps:
        return nothing

    spelled = _spelled(encoded, bitmaps).groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    phrases = materialized(spelled.withColumn("phrase", F.col("phrase").cast("string")), "collocations", "phrases")
    single = words.where(F.col("word") != F.lit(ALL_WORDS)).select("lang", F.col("word").cast("string").alias("phrase"), "n")
    counts = single.union(phrases.select("lang", "phrase", "n"))
    totals = words.where(F.col("word") == F.lit(ALL_WORDS)).select("lang", "n")  # one row for each language
    cuts = phrases.withColumnRenamed("n", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = (cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - length)"))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(F.broadcast(totals), "lang"))
    cuts = materialized(cuts, "collocations", "cuts")
    # A longer phrase is never more frequent than one between, so it is enough to look one word further.
    parts = [cuts.where((F.col("length") > 2) & (F.col("cut") == cut) & (100 * F.col("a") >= same_share * F.col(n))).select("lang", F.col(part).alias("phrase"))
             for part, n, cut in (("left", "l", F.col("length") - 1), ("right", "r", F.lit(1)))]
    return lowest_scores(cuts).join(parts[0].union(parts[1]), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "l", "r", "n", "score")
