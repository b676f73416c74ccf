"""Phrases of two to four words that occur together more often than their parts suggest.

Texts form a weighted de Bruijn graph: each run of four words is an edge from its first three words to its last three. Only
edges are counted in the texts. A shorter phrase is a node on the way, so its count is the flow through it: the edges that
begin with it, and the shorter runs that end where a piece of text ends. Paths that hardly branch are compacted last: a
phrase gives way to a longer one that takes most of its flow.

Most runs of words are rare and can be in no result. So two passes first count words and pairs, then runs of three and four, in
tables of fixed size, in which several may share a counter. Where a run is surely rare, it ends as if the text did.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.scan import blocks, fold_case, mix, span_hashes, utf8

LONGEST = 4
SLOT_BITS, PART_BITS = 28, 16  # a table says of 2 ** 28 counters (32 MB) which ones reach the least count
HELD = 1 << 21  # slots that a task sorts at a time
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
ENDS = np.zeros(256, bool)  # characters that end a piece of text
ENDS[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN = ENDS.copy()
BETWEEN[[32, 9]] = True


class Words(NamedTuple):
    """The words of a block of texts: hashes, owners (positions of their texts), whether the next one is in the same piece, a
    hash that includes the language, and where they begin in a copy of the block with one space after each."""

    hashes: np.ndarray
    text: np.ndarray
    joined: np.ndarray
    keys: np.ndarray
    at: np.ndarray
    line: np.ndarray


def read_words(lang: pa.Array, data: np.ndarray, bounds: np.ndarray) -> Words:
    line = np.insert(fold_case(data), bounds[1:], 10)  # pieces end with their text
    inside = np.concatenate([[False], ~BETWEEN[line], [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    hashes = span_hashes(line, starts, ends)
    text = np.searchsorted(bounds[:-1] + np.arange(len(lang)), starts, "right") - 1
    piece = np.cumsum(ENDS[line])[starts]
    names, at = utf8(lang)
    keys = mix(hashes + span_hashes(names, at[:-1], at[1:])[text] * _FACTOR)
    kept = inside[1:-1].copy()
    kept[ends] = True
    spaced = np.where(inside[1:-1], line, 32).astype(np.uint8)[kept]
    return Words(hashes, text, np.append(piece[1:] == piece[:-1], False), keys, np.concatenate([[0], np.cumsum(ends - starts + 1)]), spaced)


def runs(words: Words, tables: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the runs of words whose parts may all be frequent: length, first words and keys.

    The first table tells of one and two words, the second of three and four. Two lengths beyond the tables are given in full.
    """
    at, keys = np.arange(len(words.keys)), words.keys
    for size in range(1, 2 * min(len(tables), 1) + 3):
        if size > 1:
            able = np.zeros(len(words.keys) + 1, bool)
            able[at] = True
            going = able[at + 1]
            if size == 2:
                going &= words.joined[at]
            at = at[going]
            keys = mix(keys[going] * _FACTOR + words.hashes[at + size - 1])
        if size <= 2 * len(tables):
            slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            able = (tables[(size - 1) // 2][slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
            at, keys = at[able], keys[able]
        yield size, at, keys


def frequent_slots(texts: DataFrame, least: int, known: list[np.ndarray]) -> np.ndarray:
    """Bit table of the counters that reach `least`, counting all runs that are one or two words longer than in `known`."""
    parts = 1 << (SLOT_BITS - PART_BITS)
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found = np.sort(np.concatenate(held or [np.zeros(0, np.uint64)]))
            held.clear()
            enough = np.zeros(len(found), bool)
            enough[least:] = found[least:] == found[:-least]
            found = found[~enough]
            cuts = np.searchsorted(found, np.arange(parts + 1, dtype=np.uint64) << np.uint64(PART_BITS))
            low = found.astype(np.uint16)
            return pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["part", "slots"]
            )

        for batch, data, bounds in blocks(batches):
            words = read_words(batch.column("lang"), data, bounds)
            held += [keys >> np.uint64(64 - SLOT_BITS) for size, _, keys in runs(words, shared.value) if size > 2 * len(shared.value)]
            if sum(map(len, held)) > HELD:
                yield flush()
        yield flush()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = None, np.zeros(1 << PART_BITS, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(seen >= least).tobytes()], pa.binary())], ["part", "bits"])

        for batch in batches:
            for now, found in zip(batch.column("part").to_pylist(), batch.column("slots")):
                if part not in (None, now):
                    yield bits()
                    seen[:] = 0
                part = now
                np.add.at(seen, np.frombuffer(found.as_buffer(), np.uint16), 1)
        if part is not None:
            yield bits()

    merged = texts.mapInArrow(slots, "part int, slots binary").where(F.length("slots") > 0)
    merged = merged.repartition("part").sortWithinPartitions("part").mapInArrow(count, "part int, bits binary").toArrow()
    table = np.zeros((parts, (1 << PART_BITS) // 8), np.uint8)
    for part, bits in zip(merged["part"].to_pylist(), merged["bits"]):
        table[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return table.reshape(-1)


def count_edges(texts: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """Count the longest run from each word on that may be frequent: lang, phrase, n. An empty phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            lang = batch.column("lang")
            words = read_words(lang, data, bounds)
            if not len(words.keys):
                continue
            names = lang.dictionary_encode()
            all_words = np.bincount(names.indices.to_numpy()[words.text], minlength=len(names.dictionary))
            yield pa.RecordBatch.from_arrays([names.dictionary, pa.array([""] * len(all_words)), pa.array(all_words)], ["lang", "phrase", "n"])
            length, longest = np.zeros(len(words.keys), int), words.keys.copy()
            for size, at, keys in runs(words, shared.value):
                length[at], longest[at] = size, keys
            used = np.flatnonzero(length)
            _, first, n = np.unique(longest[used], return_index=True, return_counts=True)
            first = used[first]
            begin, end = words.at[first], words.at[first + length[first]] - 1
            offsets = np.concatenate([[0], np.cumsum(end - begin)])
            letters = words.line[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)]
            phrases = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(words.text[first])), phrases, pa.array(n)], ["lang", "phrase", "n"])

    return texts.mapInArrow(gather, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Exact counts of all phrases of up to four words that occur `least` times or more: lang, phrase, n, size.

    The empty phrase counts the words of a language.
    """
    text, lang = (F.coalesce(F.col(c).cast("string"), F.lit(other)) for c, other in (("text", ""), ("lang", "und")))
    texts = docs.select(lang.alias("lang"), text.alias("text"))
    tables: list[np.ndarray] = []
    for _ in range(2):
        tables.append(frequent_slots(texts, least, tables))
    edges = count_edges(texts, tables)
    begins = F.array_distinct(F.array(*(F.substring_index("phrase", " ", k) for k in range(1, LONGEST + 1))))
    flow = edges.select("lang", F.explode(begins).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.size(F.split("phrase", " "))
    return flow.where((F.col("n") >= least) | (F.col("phrase") == "")).withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(size))


def best_phrases(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """Rank each language's phrases by how firmly their words belong together.

    `docs` has lang and text; other columns are ignored. Returns lang, rank, phrase, a (occurrences), l and r (those of its
    two parts), n (words of the language) and score: 2,000,000 * a / (l + r), rounded down, at the cut that gives the
    lowest. Phrases lie within a piece, which ends at . , ; : ! ? and line ends; A to Z are lower-cased. A phrase is left
    out if it occurs less than `least` times or if a longer one takes `share` per cent of its occurrences. Null languages count
    as `und`, null texts as empty; repeated rows count each. Ties are ranked by count, then by the phrase's bytes.
    """
    counts = phrase_counts(docs, least).checkpoint()
    phrases = counts.where(F.col("size") >= 2).select("lang", "phrase", "size", F.col("n").alias("a"))
    parts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    parts = parts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # The product may pass 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(20)) div cast(l + r as decimal(20)) as long)")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
    longer = phrases.where("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # One language may have most phrases, so its best are first sought in shares.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where(F.col("size") == 0).select("lang", "n")
    return scored.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
