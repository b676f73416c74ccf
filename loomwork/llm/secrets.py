"""Passwords, keys and tokens in texts, found by pattern and by how random their characters are.

Three patterns find secrets that are named as such or have a known form. They also label the corpus: what they find teaches
a Markov model of random strings, other text one of ordinary words and identifiers. Long tokens with letters and digits
teach neither, for they may be secrets or not. The models give the chance of each character after the one before. A long
token that the first explains much better than the second is a secret too. So is one that even draws from all characters
explain better, since keys may have an alphabet that no labelled one has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.scan import blocks

KINDS = ("assign", "access", "hex", "random")
PATTERNS = (
    re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    re.compile(rb"(AKIA[A-Z0-9]+)"),
    re.compile(rb"([0-9a-f]{24,})"),
)
SHORTEST = (6, 20, 24)  # characters of the secret itself; a shorter match is none
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(rb"[0-9][+/_=-]*[A-Za-z]|[A-Za-z][+/_=-]*[0-9]")
SIZE = len(ALPHABET) + 1
CODES = np.zeros(256, np.uint8)  # 0 stands for every other character
CODES[list(ALPHABET)] = np.arange(1, SIZE)


def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of texts with a line feed after each, which no secret holds, and where each text begins."""
    for batch, data, bounds in blocks(batches):
        yield batch, np.insert(data, bounds[1:], 10), bounds[:-1] + np.arange(batch.num_rows)


def pattern_matches(data: bytes) -> Iterator[tuple[int, re.Match]]:
    for kind, pattern in enumerate(PATTERNS):
        for match in pattern.finditer(data):
            if match.end(1) - match.start(1) >= SHORTEST[kind]:
                yield kind, match


def pair_counts(codes: np.ndarray) -> np.ndarray:
    """How often each character follows each other one; neither may be outside the alphabet."""
    return np.bincount(codes[:-1].astype(int) * SIZE + codes[1:], minlength=SIZE * SIZE)


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratios to ordinary text for every pair of neighbouring characters: of secrets, and of even draws.

    All texts take part. A secret that several texts hold counts once. The driver receives two counts per pair.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, secrets = np.zeros(SIZE * SIZE, int), set()
        for _, line, _ in lines(batches):
            codes, data = CODES[line], line.tobytes()
            for match in TOKEN.finditer(data):
                if MIXED.search(match[0]):
                    codes[match.start() : match.end()] = 0
            for _, match in pattern_matches(data):
                secrets.add(match[1])
                codes[match.start(1) : match.end(1)] = 0
            ordinary += pair_counts(codes)
            if len(secrets) > 10_000:
                yield pa.RecordBatch.from_pydict({"secret": list(secrets), "pair": [None] * len(secrets), "n": [1] * len(secrets)}, schema=rows)
                secrets.clear()
        names = [None] * SIZE**2 + list(secrets)
        pairs = [*range(SIZE**2), *[None] * len(secrets)]
        yield pa.RecordBatch.from_pydict({"secret": names, "pair": pairs, "n": [*ordinary.tolist(), *[1] * len(secrets)]}, schema=rows)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SIZE * SIZE), int)
        for batch in batches:
            known = batch.column("pair").is_valid()
            common = batch.filter(known)
            np.add.at(counts[0], common.column("pair").to_numpy(), common.column("n").to_numpy())
            found = b"\n".join(batch.filter(pa.compute.invert(known)).column("secret").to_pylist())
            counts[1] += pair_counts(CODES[np.frombuffer(found, np.uint8)]) if found else 0
        yield pa.RecordBatch.from_arrays([pa.array(range(SIZE**2), pa.int32()), *map(pa.array, counts)], ["pair", "ordinary", "random"])

    rows = pa.schema([("secret", pa.binary()), ("pair", pa.int32()), ("n", pa.int64())])
    labelled = docs.select("text").mapInArrow(label, "secret binary, pair int, n long").groupBy("secret", "pair").agg(F.sum("n").alias("n"))
    counts = labelled.mapInArrow(spell, "pair int, ordinary long, random long").groupBy("pair").agg(F.sum("ordinary"), F.sum("random"))
    table = np.zeros((2, SIZE * SIZE))
    for pair, ordinary, random in counts.toLocalIterator():
        table[:, pair] = ordinary, random
    table = table.reshape(2, SIZE, SIZE)[:, 1:, 1:] + 1
    chance = np.log(table / table.sum(2, keepdims=True))
    return np.stack([chance[1] - chance[0], -np.log(SIZE - 1) - chance[0]]).reshape(2, -1)


def evidence(token: bytes, ratio: np.ndarray) -> float:
    """A token's log-likelihood ratio, the higher one. A pair that occurs again counts once: repetition is not random."""
    codes = CODES[np.frombuffer(token, np.uint8)].astype(int) - 1
    pairs = np.unique(codes[:-1] * (SIZE - 1) + codes[1:])
    return float(ratio[:, pairs].sum(1).max())


def find_secrets(docs: DataFrame, least: float = 15.0) -> DataFrame:
    """Find secrets in every text of `docs` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, text and spans, an array of (start, end, kind) in characters, the end not
    included, sorted. `kind` is a position in KINDS. Tokens of 16 characters or more are secrets if their log-likelihood
    ratio is at least `least`, unless they are plain numbers or overlap what a pattern found. A null text counts as empty;
    repeated rows are judged alike.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ratio = train(texts)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, line, begins in lines(batches):
            data = line.tobytes()
            found = [(*match.span(), kind) for kind, match in pattern_matches(data)]
            taken = np.zeros(len(line) if found else 0, bool)
            for start, end, _ in found:
                taken[start:end] = True
            for match in TOKEN.finditer(data):
                start, end = match.span()
                if not taken[start:end].any() and not match[0].isdigit() and evidence(match[0], ratio) >= least:
                    found.append((start, end, KINDS.index("random")))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            if found:
                characters = np.concatenate([[0], np.cumsum((line & 0xC0) != 0x80)])
                for start, end, kind in sorted(found):
                    text = int(np.searchsorted(begins, start, "right")) - 1
                    start, end = (int(characters[x] - characters[begins[text]]) for x in (start, end))
                    spans[text].append({"start": start, "end": end, "kind": kind})
            for text in spans:
                text.sort(key=lambda s: (s["start"], s["kind"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(span))], ["doc_id", "text", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, text string, spans array<struct<start:int,end:int,kind:int>>")


def redact(found: DataFrame) -> DataFrame:
    """Replace the spans of `find_secrets` by <SECRET>: doc_id, text. Overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        kept = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit("<SECRET>"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], kept).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("spans", start, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.select("doc_id", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("text"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per pattern and the spans as text, `kind:start:end` joined by commas, for every row of `find_secrets`."""

    def listing(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    named = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listing(named), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
