"""Stretches of text that repeat one sequence of words at least four times, and texts without the repeats.

Periods are searched by octave: for periods from P to 2P - 1 a text is cut into tiles that start P words apart and overlap.
A tile is solved on its own. If its first 2P words stand again one period later, the words before and after them are
compared with those a period later until they differ or the tile ends. What is found are fragments of runs. Fragments of one
text and period then meet in a shuffle, where those that touch are stitched together. Only texts with fragments are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loomwork.llm.scan import blocks, mix, utf8, word_hashes

REPEATS = 4  # a run holds its period this often
SHORTEST = 6  # and this many words
TILE = 6  # periods' octaves that a tile reaches ahead
COMPARED = 1 << 21  # words that are compared at a time
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_divisors = np.arange(2)


def smallest_divisors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number up to `limit`."""
    global _divisors
    if len(_divisors) <= limit:
        table = np.arange(2 * limit + 1)
        for d in range(2, int(len(table) ** 0.5) + 1):
            if table[d] == d:
                multiples = table[d * d :: d]
                multiples[multiples == np.arange(d * d, len(table), d)] = d
        _divisors = table
    return _divisors


def is_smallest(at: np.ndarray, period: np.ndarray, size: int, half: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """False where the `period` words from `at` are themselves a repeated shorter sequence.

    `half` and `whole` are hashes of all windows of size / 2 and `size` words; two windows cover any span that is compared.
    """
    smallest = np.ones(len(at), bool)
    rest, divisors = period.copy(), smallest_divisors(2 * size)
    while (rest > 1).any():
        shorter = period // divisors[rest]
        span = period - shorter
        for hashes, width, used in ((half, max(1, size // 2), span < size), (whole, size, span >= size)):
            k = np.flatnonzero(used & (rest > 1))
            first, last = at[k], at[k] + span[k] - width
            smallest[k] &= (hashes[first] != hashes[first + shorter[k]]) | (hashes[last] != hashes[last + shorter[k]])
        rest //= divisors[rest]
    return smallest


def solve_tiles(words: np.ndarray, size: int, half: np.ndarray, whole: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Fragments with periods from `size` to 2 * size - 1: period, first, last.

    Every word from `first` up to but not including `last` equals the one a period later. All fragments of a run together
    cover it without a gap.
    """
    rows = len(whole) // size
    if rows < 2:
        return
    later = np.zeros((rows + 1) * size, np.uint64)
    later[: len(whole) - size] = whole[size:]
    same = whole[: rows * size : size, None] == later[: rows * size].reshape(rows, size)
    twice = same[:-1] & same[1:]
    # Neighbouring tiles of one run overlap, so its first tile and every fourth suffice.
    chosen = twice.copy()
    chosen[1:] &= ~twice[:-1] | (np.arange(1, len(twice)) % 4 == 0)[:, None]
    tile, shift = np.nonzero(chosen)
    at, period = tile * size, shift + size
    primitive = is_smallest(at, period, size, half, whole)
    at, period = at[primitive], period[primitive]
    step = max(1, COMPARED // (size * (TILE + 1)))
    for k in range(0, len(at), step):
        start, q = at[k : k + step, None], period[k : k + step, None]
        ahead = start + np.arange(TILE * size)
        back = start - 1 - np.arange(size)
        differs = [(i < 0) | (i + q >= len(words)) | (words.take(i, mode="clip") != words.take(i + q, mode="clip")) for i in (ahead, back)]
        forward, backward = (np.where(d.any(1), d.argmax(1), d.shape[1]) for d in differs)
        start, q = start[:, 0], q[:, 0]
        length = forward + backward
        cut = (forward == TILE * size) | (backward == size)
        kept = cut | ((length >= (REPEATS - 1) * q) & (length + q >= SHORTEST))
        yield q[kept], (start - backward)[kept], (start + forward)[kept]


def find_fragments(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments of a block of texts: text, period, first, last, counted from the text's first word and sorted by text."""
    sizes = np.diff(at)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    # A value of its own after each text keeps runs from going on into the next text.
    line = mix(np.arange(len(words) + len(sizes), dtype=np.uint64) + _FACTOR)
    line[np.arange(len(words)) + texts] = words
    starts = at[:-1] + np.arange(len(sizes))
    found = [tuple(np.zeros(0, int) for _ in range(3))]
    size, half, whole = 1, line, line
    while REPEATS * size <= sizes.max(initial=0):
        found += solve_tiles(line, size, half, whole)
        half, whole = whole, mix(whole[:-size] * _FACTOR + whole[size:])
        size *= 2
    period, first, last = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(starts, first, "right") - 1
    inside = first + period < starts[text] + sizes[text]  # else a copy in a later text
    order = np.flatnonzero(inside)[np.argsort(text[inside], kind="stable")]
    return text[order], period[order], (first - starts[text])[order], (last - starts[text])[order]


def with_fragments(docs: DataFrame) -> DataFrame:
    """Add to each text its fragments, an array of (period, first, last)."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            text, *spans = find_fragments(*word_hashes(data, bounds))
            values = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in spans], ["period", "first", "last"])
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values)], [*batch.schema.names, "fragments"])

    fragment = StructType().add("period", "integer").add("first", "integer").add("last", "integer")
    schema = StructType(list(docs.schema.fields)).add("fragments", ArrayType(fragment))
    return docs.mapInArrow(solve, schema)


def stitch(fragments: DataFrame) -> DataFrame:
    """Join touching fragments (row, period, first, last) to whole runs: row, runs (start, period, length), sorted."""
    order = Window.partitionBy("row", "period").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = fragments.withColumn("new", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
    parts = parts.withColumn("part", F.sum("new").over(order))
    runs = parts.groupBy("row", "period", "part").agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def find_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text of `docs` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, text and runs, an array of (start, period, length) in words, sorted. Words are
    runs of characters other than space and tab to carriage return. A run is a stretch with this smallest period, at
    least four periods and six words long, that no neighbouring word extends. Runs may overlap. A null text counts as
    empty and has none; repeated rows are judged one by one.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tiled = with_fragments(texts)
    none = F.expr("cast(array() as array<struct<start:int,period:int,length:int>>)")
    marked = tiled.where(F.size("fragments") > 0).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    runs = stitch(marked.select("row", F.inline("fragments")))
    marked = marked.join(runs, "row", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    return tiled.where(F.size("fragments") == 0).select("doc_id", "text", none.alias("runs")).unionByName(marked)


def collapse_runs(found: DataFrame) -> DataFrame:
    """Keep only the first period of every run of `find_runs`: its rows with the words that stay joined by one space."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            data, kept = data.tobytes(), []
            for k, runs in enumerate(batch.column("runs")):
                words = data[bounds[k] : bounds[k + 1]].split()  # bytes split at the same characters as words do
                if len(runs):
                    start, period, length = (x.to_numpy() for x in runs.values.flatten())
                    covered = np.zeros(len(words) + 1, int)
                    np.add.at(covered, start + period, 1)
                    np.add.at(covered, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
                kept.append(b" ".join(words))
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(kept, pa.binary()).cast(pa.string()))

    return found.mapInArrow(collapse, found.schema)


def run_report(found: DataFrame) -> DataFrame:
    """Count and digest the runs of `find_runs`, with the longest one and a digest of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return collapse_runs(found).withColumn("best", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").cast("long").alias("start"),
        (-F.col("best.less")).cast("long").alias("length"),
        F.col("best.period").cast("long").alias("period"),
        F.floor(F.expr("-1000L * best.less div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
