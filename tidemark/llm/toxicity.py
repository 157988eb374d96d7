"""Toxic passages by maximum-scoring segment search.

Fitting learns, for the words that toxic documents overuse, the log-odds of a word in toxic against
clean documents, smoothed by a Dirichlet prior whose mean is the word's share of the whole corpus.
All other words share one slightly negative score. A linear scan over a document then finds every
maximal segment (no extension or cut of it scores higher), and extreme-value statistics of clean
documents turn the segments' scores into one probability per document.

Fitting reads at most ``max_labelled`` labelled documents, whose words bound the model's size; the prior
counts the words of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import byte_texts, pieces

#: Upper-case letters become lower-case; bytes that are no letters of any alphabet become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


#: Lengths in bytes at which the beginning of a word is a token of its own, as languages inflect at the end.
STEMS = (4, 6, 8)


def letter_words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def forms(word: bytes) -> list[bytes]:
    """A word and its beginnings, longest first."""
    return [word, *(word[:n] for n in reversed(STEMS) if n < len(word))]


class KnownForms(dict):
    """For each word its forms within a given vocabulary; at most ``remember`` words are kept at once."""

    def __init__(self, vocabulary: Collection[bytes], remember: int = 300_000):
        super().__init__()
        self.vocabulary, self.remember = vocabulary, remember

    def __missing__(self, word: bytes) -> list[bytes]:
        if len(self) >= self.remember:
            self.clear()
        known = self[word] = [form for form in forms(word) if form in self.vocabulary]
        return known


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the overused words, the score of any other word, the share of toxic documents, and
    the extreme-value constant of clean documents (how often a chance segment starts per word)."""

    words: dict[bytes, float]
    other: float
    toxic_share: float
    chance: float


def maximal_segments(scores: list[tuple[int, float]], other: float = 0.0) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in order, in linear time.

    ``scores`` holds (place, score) of the positive places in order; every place between them
    scores ``other`` (not positive).
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, earlier segment
    total, expected = 0.0, 0
    for place, score in scores:
        total += other * (place - expected)
        start, end, low, high = place, place + 1, total, total + score
        total, expected = high, place + 1
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, end, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def chance_probability(scores: list[float], chance: float, length: int) -> float:
    """How likely a clean text of ``length`` words has segments with at least these scores.

    With ``chance * length * exp(-score)`` expected segments above a score, the probability for the
    sum of the best r normalised scores is known; the least one over r counts.
    """
    best, total = 1.0, 0.0
    base = math.log(max(chance * length, 1e-12))
    for r, score in enumerate(sorted(scores, reverse=True), start=1):
        if score <= base:
            break
        total += score - base
        log_p = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
        best = min(best, -math.expm1(-math.exp(min(log_p, 0.0))))
    return best


def passages(text: bytes, model: ToxicityModel, known: KnownForms) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words and the maximal toxic segments (in words) of a text; each word scores as its
    longest form that the model knows. ``known`` holds the forms within the model's words."""
    words = letter_words(text)
    scored = [(place, model.words[found[0]]) for place, found in enumerate(map(known.__getitem__, words)) if found]
    return len(words), maximal_segments(scored, model.other) if scored else []


def _word_counts(docs: DataFrame, words: frozenset[bytes] | None = None) -> DataFrame:
    """How many texts of all, toxic and clean rows of ``docs`` (text, toxic) have each word (of ``words``
    only, if given); the empty word has the sums over all words. A text that repeats one rare word
    many times thus says no more about it than any other."""

    def rows(counts: dict[int | None, Counter]) -> pa.RecordBatch:
        listed = [(toxic, word, n) for toxic, counter in counts.items() for word, n in counter.items()]
        return pa.RecordBatch.from_pylist([dict(zip(("toxic", "word", "n"), row)) for row in listed],
                                          pa.schema({"toxic": pa.int32(), "word": pa.binary(), "n": pa.int64()}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int | None, Counter] = {}
        known = None if words is None else KnownForms(words)
        for batch in pieces(batches, "text"):
            for text, toxic in zip(byte_texts(batch.column("text")), batch.column("toxic").to_pylist()):
                found = set(letter_words(text))
                into = counts.setdefault(toxic, Counter())
                into[b""] += len(found)
                into.update(set(chain.from_iterable(map(forms if known is None else known.__getitem__, found))))
            if sum(map(len, counts.values())) > 500_000:
                yield rows(counts)
                counts = {}
        yield rows(counts)

    total = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("n"))), F.lit(0))
    return (docs.select("text", "toxic").mapInArrow(count, "toxic int, word binary, n long").groupBy("word")
            .agg(total(1).alias("toxic"), total(0).alias("clean"), F.sum("n").alias("all")))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_count: int = 5, prior_share: float = 0.03,
        min_z: float = 3.0, min_log_odds: float = 4.0) -> ToxicityModel:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1; other values are
    left out; a document with both labels is toxic).

    Copies of a labelled text count once. A word is kept if it is in ``min_count`` toxic texts, however
    many there are in other languages, and its log-odds reach ``min_log_odds`` and lie ``min_z`` standard
    deviations above zero. The prior weighs ``prior_share`` of the labelled words. Without toxic documents the model
    knows no word.
    """
    texts = docs.select("doc_id", "text")
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    chosen = (texts.join(F.broadcast(sample), "doc_id").groupBy(F.xxhash64("text"))
              .agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*").collect())
    share = (sum(row.toxic for row in chosen) + 1) / (len(chosen) + 2)
    if not any(row.toxic for row in chosen):
        return ToxicityModel({}, 0.0, share, 1.0)
    labelled = texts.join(F.broadcast(docs.sparkSession.createDataFrame(chosen, sample.schema)), "doc_id")

    # All words of min_count toxic texts are tested; the labelled sample bounds how many there are.
    counted = (_word_counts(labelled).where((F.col("toxic") >= min_count) | (F.length("word") == 0))
               .orderBy("word").collect())
    in_toxic, in_clean = counted[0].toxic, counted[0].clean
    prior_words = prior_share * (in_toxic + in_clean)
    candidates = {bytes(row.word): (row.toxic, row.clean) for row in counted[1:]}
    everywhere = {bytes(row.word): row["all"] for row in
                  _word_counts(texts.withColumn("toxic", F.lit(None).cast("int")), frozenset(candidates)).collect()}

    words, toxic_rest, clean_rest = {}, 1.0, 1.0
    for word, (toxic, clean) in candidates.items():
        prior = prior_words * everywhere[word] / everywhere[b""]
        p_toxic = (toxic + prior) / (in_toxic + prior_words)
        p_clean = (clean + prior) / (in_clean + prior_words)
        log_odds = math.log(p_toxic / (1 - p_toxic)) - math.log(p_clean / (1 - p_clean))
        if log_odds > max(min_log_odds, min_z * math.sqrt(1 / (toxic + prior) + 1 / (clean + prior))):
            words[word] = math.log(p_toxic / p_clean)
            if not any(form in words for form in forms(word)[1:]):
                toxic_rest, clean_rest = toxic_rest - p_toxic, clean_rest - p_clean
    other = math.log(max(toxic_rest, 0.5) / clean_rest)
    model = ToxicityModel(words, min(0.0, other), share, 1.0)
    return replace(model, chance=_chance(labelled.where("toxic = 0"), model))


def _chance(clean: DataFrame, model: ToxicityModel) -> float:
    """The extreme-value constant: clean texts have ``chance * exp(-score)`` segments a word above a
    score, counted here at the lowest score that a segment can have."""
    lowest = min(model.words.values(), default=0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, words, known = 0, 0, KnownForms(model.words)
        for batch in pieces(batches, "text"):
            for text in byte_texts(batch.column("text")):
                length, found = passages(text, model, known)
                segments, words = segments + len(found), words + length
        yield pa.RecordBatch.from_pydict({"segments": [segments], "words": [words]})

    row = clean.select("text").mapInArrow(measure, "segments long, words long").agg(F.sum("segments"), F.sum("words")).first()
    return ((row[0] or 0) + 1) * math.exp(lowest) / ((row[1] or 0) + 1)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages``, the maximal segments that clean texts of this
    length rarely have, as word ranges (end exclusive) with their scores.

    The score is the probability that a document is toxic, given how likely its segments are in a
    clean one. Null, empty and wordless texts get the share of toxic documents. Columns of ``docs``
    with those names are replaced. No shuffle.
    """
    rest = docs.drop("toxicity", "toxic_passages")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownForms(model.words)
        for batch in pieces(batches, text):
            scores, significant = [], []
            for content in byte_texts(batch.column(text)):
                length, found = passages(content, model, known)
                p = chance_probability([s for *_, s in found], model.chance, length)
                scores.append(model.toxic_share / (model.toxic_share + (1 - model.toxic_share) * p))
                significant.append([dict(zip(("start", "end", "score"), segment)) for segment in found
                                    if chance_probability([segment[2]], model.chance, length) < 0.05])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(significant, spans)],
                                             names=[*batch.schema.names, "toxicity", "toxic_passages"])

    found_type = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                           T.StructField("score", T.DoubleType())]))
    return rest.mapInArrow(score, T.StructType([*rest.schema, T.StructField("toxicity", T.DoubleType()),
                                                T.StructField("toxic_passages", found_type)]))
