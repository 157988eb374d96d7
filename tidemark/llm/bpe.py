"""Byte-pair encoding and decoding with a published vocabulary.

A word is a doubly linked list of symbols. A priority queue holds the merge rank of each adjacent
pair; the lowest rank merges first, leftmost among equals, and entries whose symbols have changed
since they were queued are skipped. Decoding concatenates the vocabulary's strings.

The vocabulary file is a ``tokenizers`` JSON file of the kind that marks word ends with ``</w>``,
lower-cases, and drops white space. It is read once on the driver and sent to the tasks: its size
is fixed by the tokenizer, not by the data.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import byte_texts, pieces

WORD_END = "</w>"
#: Unicode white space, which separates words and is dropped.
SPACES = r"\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
ID_BITS = 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary: itself where it
    is printable in Latin-1, else the next free code point from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe(dict):
    """Token ids of white-space separated chunks, as packed bytes; a dict that fills itself.

    ``encode`` returns little-endian unsigned 32-bit ids, ``decode`` the text that they stand for.
    At most ``remember`` chunks are kept, then the memory is emptied; results don't depend on it.
    """

    def __init__(self, vocabulary_json: str, remember: int = 700_000):
        super().__init__()
        spec = json.loads(vocabulary_json)
        vocabulary = spec["model"]["vocab"]
        self.remember = remember
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in vocabulary.items()} | {i: s for s, i in self.special.items()}
        merges = spec["model"]["merges"]
        self.ranks = {vocabulary[left] << ID_BITS | vocabulary[right]: r for r, (left, right) in enumerate(merges)}
        self.merged = [vocabulary[left + right] for left, right in merges]
        characters = byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.final = [vocabulary[c + WORD_END] for c in characters]
        #: The rank of each pair of bytes within a word, and at its end.
        self.inner_ranks, self.final_ranks = ([self.ranks.get(left << ID_BITS | right) for left in self.inner for right in last]
                                              for last in (self.inner, self.final))
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        """What is remembered of some ids."""
        return struct.pack(f"<{len(ids)}I", *ids)

    #: Adds up what is remembered of several words.
    joined = staticmethod(b"".join)

    def merge(self, word: bytes) -> list[int]:
        """The symbols of one word, merged lowest rank first."""
        inner, size = self.inner, len(word)
        ids = [inner[b] for b in word]
        ids[-1] = self.final[word[-1]]
        if size == 1:
            return ids
        inner_ranks, rank_of, merged_ids = self.inner_ranks, self.ranks.get, self.merged
        pair_ranks = [inner_ranks[left << 8 | right] for left, right in zip(word, word[1:])]
        pair_ranks[-1] = self.final_ranks[word[-2] << 8 | word[-1]]
        bits = size.bit_length()
        mask = (1 << bits) - 1
        queue = [rank << bits | at for at, rank in enumerate(pair_ranks) if rank is not None]
        if not queue:
            return ids
        pair_ranks.append(None)
        heapify(queue)
        before, after = list(range(-1, size)), list(range(1, size + 1))
        while queue:
            entry = heappop(queue)
            at, rank = entry & mask, entry >> bits
            if pair_ranks[at] != rank:
                continue  # stale: one of the two symbols has merged since
            right = after[at]
            merged = ids[at] = merged_ids[rank]
            following = after[at] = after[right]
            ids[right], pair_ranks[right], pair_ranks[at] = -1, None, None
            if following < size:
                before[following] = at
                rank = pair_ranks[at] = rank_of(merged << ID_BITS | ids[following])
                if rank is not None:
                    heappush(queue, rank << bits | at)
            left = before[at]
            if left >= 0:
                rank = pair_ranks[left] = rank_of(ids[left] << ID_BITS | merged)
                if rank is not None:
                    heappush(queue, rank << bits | left)
        return [i for i in ids if i >= 0]

    def keep(self, key: bytes, ids):
        if len(self) >= self.remember:
            self.clear()
        if len(key) <= 64:
            self[key] = ids
        return ids

    def word_ids(self, word: bytes):
        known = self.get(word)
        return self.keep(word, self.packed(self.merge(word))) if known is None else known

    def chunk_ids(self, chunk: str):
        if self.splitter and "<" in chunk:
            parts = self.splitter.split(chunk)
            if len(parts) > 1:
                return self.joined([self.packed([self.special[p]]) if p in self.special else self.chunk_ids(p) for p in parts if p])
        if chunk.isascii():
            chunk = chunk.lower()
        else:  # letter by letter, as lower-casing a whole text treats a final sigma differently
            chunk = "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
        return self.joined([self.word_ids(word.encode("utf-8")) for word in WORDS.findall(chunk)])

    def __missing__(self, chunk: bytes):
        word = chunk.rstrip(b".,;:!?")
        if not word.isalpha():  # of bytes: A to Z only
            return self.keep(chunk, self.chunk_ids(chunk.decode("utf-8", "replace")))
        ids = self.word_ids(word.lower())
        return self.keep(chunk, self.joined([ids, self.word_ids(chunk[len(word):])]) if len(word) < len(chunk) else ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class WordTokens(WordBpe):
    """Only the number of tokens of each chunk, which takes less room, so that more chunks are remembered."""

    packed = staticmethod(len)
    joined = staticmethod(sum)

    def __init__(self, vocabulary_json: str, remember: int = 2_000_000):
        super().__init__(vocabulary_json, remember)

    def count(self, text: bytes) -> int:
        return sum(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def shared_bpe(vocabulary_json: str, kind: type[WordBpe] = WordBpe) -> WordBpe:
    """One encoder for each Python worker, so its memory of words serves all tasks that run there."""
    return kind(vocabulary_json)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens`` to each row.

    Special tokens written out in a text become their single id. A null or empty text has no
    tokens. Columns of ``docs`` with those names are replaced. No shuffle; one pass over the rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    rest = docs.drop("token_ids", "n_tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(vocabulary.value)
        for batch in pieces(batches, text):
            ids = [bpe.encode(t) for t in byte_texts(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                names=[*batch.schema.names, "token_ids", "n_tokens"])

    return rest.mapInArrow(encode, T.StructType([*rest.schema, T.StructField("token_ids", T.BinaryType()),
                                                 T.StructField("n_tokens", T.LongType())]))


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` as ``encode_documents`` does, without the ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    rest = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(vocabulary.value, WordTokens)
        for batch in pieces(batches, text):
            counts = pa.array([bpe.count(t) for t in byte_texts(batch.column(text))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, "n_tokens"])

    return rest.mapInArrow(count, T.StructType([*rest.schema, T.StructField("n_tokens", T.LongType())]))


def decode_documents(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the vocabulary's strings of ``token_ids``, separated by single spaces, special
    tokens included. Null ids decode to an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    rest = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(vocabulary.value)
        for batch in pieces(batches, ids):
            texts = [bpe.decode(i or b"") for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return rest.mapInArrow(decode, T.StructType([*rest.schema, T.StructField("decoded", T.StringType())]))


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of its decoded text, to compare
    the encodings of two runs or two tokenizer releases without keeping either."""
    encoded = encode_documents(docs.select("doc_id", "text"), vocabulary_path).drop("text")
    decoded = decode_documents(encoded, vocabulary_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
