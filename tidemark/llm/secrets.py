"""Secret scans through a trigram inverted index.

From each rule's regular expression follows a Boolean query over three-letter sequences that any match
must contain. Every piece of a few megabytes of documents becomes one index segment: postings of the
trigrams that the rules ask for. Intersecting and uniting postings leaves each rule its candidates, and
only those are searched with the expression. A rule without mandatory trigrams searches all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import byte_texts, pieces


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Assigned passwords and tokens, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
#: Public formats of private keys and of common services' tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: A query is True (no condition), a trigram, or ("and" | "or", parts).
Query = bool | bytes | tuple


def _joined(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and True in parts:
        return True
    parts = [p for p in dict.fromkeys(parts) if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _literal_query(strings: set[str]) -> Query:
    """Some string of the set occurs; letters in lower case, as the index has them."""
    grams = lambda s: _joined("and", [s[i:i + 3] for i in range(len(s) - 2)])
    return _joined("or", [grams(s.lower().encode()) for s in sorted(strings)])


def _analysed(items, most: int = 64) -> tuple[set[str] | None, Query]:
    """For a parsed expression, all strings it can match if they are few, else None, and its query."""
    parts: list[Query] = []
    strings, whole = {""}, True

    def broken() -> None:
        nonlocal strings, whole
        parts.append(_literal_query(strings))
        strings, whole = {""}, False

    for code, value in items:
        choices, query = None, True
        if code is sre.LITERAL:
            choices = {chr(value)}
        elif code is sre.IN and all(c is sre.LITERAL for c, _ in value):
            choices = {chr(c) for _, c in value}
        elif code is sre.SUBPATTERN:
            choices, query = _analysed(value[-1])
        elif code is sre.BRANCH:
            branches = [_analysed(branch) for branch in value[1]]
            query = _joined("or", [q for _, q in branches])
            if all(s is not None for s, _ in branches):
                choices = set().union(*(s for s, _ in branches))
        elif code in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            low, high, repeated = value
            choices, query = _analysed(repeated)
            if low == 0:
                choices, query = (choices | {""}) if choices and high == 1 else None, True
            elif (low, high) != (1, 1):
                choices = None
        if choices is not None and len(choices) * len(strings) <= most:
            strings = {s + c for s in strings for c in choices}
        else:
            broken()
            parts.append(query)
    query = _joined("and", [*parts, _literal_query(strings)])
    return (strings if whole else None), query


def trigram_query(rule: Rule) -> Query:
    """The trigrams, in lower case, that every text with a match of ``rule`` contains."""
    return _analysed(_parser.parse(rule.pattern))[1]


def _trigrams(query: Query) -> set[bytes]:
    return set() if query is True else {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


class Segment:
    """Postings of chosen trigrams over a few documents."""

    def __init__(self, texts: list[bytes], trigrams: list[bytes]):
        self.size = len(texts)
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n\n\n", dtype=np.uint8).astype(np.uint32)
        codes = data[:-2] | data[1:-1] << 8 | data[2:] << 16
        wanted = np.zeros(1 << 24, dtype=bool)
        keys = [int.from_bytes(t, "little") for t in trigrams]
        wanted[keys] = True
        places = np.flatnonzero(wanted[codes])
        ends = np.cumsum([len(t) + 1 for t in texts])
        found, owner = codes[places], np.searchsorted(ends, places, side="right")
        self.postings = {}
        for trigram, key in zip(trigrams, keys):
            mask = np.zeros(self.size, dtype=bool)
            mask[owner[found == key]] = True
            self.postings[trigram] = mask

    def candidates(self, query: Query) -> np.ndarray:
        if query is True:
            return np.ones(self.size, dtype=bool)
        if isinstance(query, bytes):
            return self.postings[query]
        combine = np.logical_and if query[0] == "and" else np.logical_or
        return combine.reduce([self.candidates(part) for part in query[1]])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``: the matches of all rules as (kind, start, end), by start and then in the rules'
    order; places count characters, the end is exclusive.

    Matches of one rule don't overlap; the leftmost counts. A match shorter than its rule asks is left
    out. Null and empty texts have none. A column of that name is replaced. No shuffle.
    """
    rest = docs.drop("secrets")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(order, rule, rule.compiled(), trigram_query(rule)) for order, rule in enumerate(rules)]
        trigrams = sorted(set().union(*(_trigrams(query) for *_, query in compiled)))
        for batch in pieces(batches, text):
            data = byte_texts(batch.column(text))
            texts = [t.decode("utf-8", "replace") for t in data]
            segment = Segment(data, trigrams)
            found: list[list] = [[] for _ in texts]
            for order, rule, pattern, query in compiled:
                for at in np.flatnonzero(segment.candidates(query)).tolist():
                    found[at].extend((m.start(), order, m.end()) for m in pattern.finditer(texts[at])
                                     if m.end(rule.group) - m.start(rule.group) >= rule.least)
            rows = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, spans)], names=[*batch.schema.names, "secrets"])

    found_type = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                           T.StructField("end", T.IntegerType())]))
    return rest.mapInArrow(scan, T.StructType([*rest.schema, T.StructField("secrets", found_type)]))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of the base spans and all spans."""
    kinds = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
