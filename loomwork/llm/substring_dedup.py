"""Exact removal of repeated byte strings with a sparse, distributed suffix array.

A string of `length` bytes that occurs twice has the same rarest-looking short gram at the same offset both times (the one
with the smallest hash). So only places around grams that occur twice can repeat. If all bytes around such a gram are
those of an earlier place, the whole place repeats. Where one gram stands among different bytes, the bytes are fetched and
range-partitioned by the gram's first bytes; each partition sorts the suffixes that start there by their first `length`
bytes and finds every one that also starts earlier in the corpus. Equal leading bytes are never split over two partitions,
so no match crosses a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.scan import blocks, mix, span_hashes

GRAM = 32
SLOT_BITS, PART_BITS = 28, 20  # a table of 2 ** 28 bits (32 MB) says which grams may occur twice
CONTEXTS = 20_000  # places that are compared at a time, or all with one lead if they are more


def slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum over every window of `width` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the grams that are smallest in some string of `length` bytes of a text, and their hashes."""
    if len(data) < length:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM) | np.uint64(1)
    width = length - GRAM + 1
    smallest = slide(grams, width, np.minimum)
    for end in bounds[1:-1]:  # no string runs on into the next text
        smallest[max(0, end - length + 1) : end] = 0
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(slide(np.concatenate([edge, smallest, edge]), width, np.maximum) == grams)
    return chosen, grams[chosen]


def repeated_grams(docs: DataFrame, length: int) -> np.ndarray:
    """Bit table of the grams that may occur twice among all texts' anchors. Its size is fixed; a full one spares less."""
    parts = 1 << (SLOT_BITS - PART_BITS)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found = np.sort(np.concatenate(held or [np.zeros(0, np.uint64)]))
            held.clear()
            third = np.zeros(len(found), bool)
            third[2:] = found[2:] == found[:-2]
            found = found[~third]
            cuts = np.searchsorted(found, np.arange(parts + 1, dtype=np.uint64) << np.uint64(PART_BITS))
            low = (found & np.uint64((1 << PART_BITS) - 1)).astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["part", "slots"]
            )

        for _, data, bounds in blocks(batches):
            held.append(anchors(data, bounds, length)[1] >> np.uint64(64 - SLOT_BITS))
            if sum(map(len, held)) > 1 << 21:
                yield flush()
        yield flush()

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("slots")):
                once, more = seen.setdefault(part, (np.zeros(1 << PART_BITS, bool), np.zeros(1 << PART_BITS, bool)))
                found = np.frombuffer(found.as_buffer(), np.uint32)
                more[found[once[found]]] = True
                more[found[1:][found[1:] == found[:-1]]] = True
                once[found] = True
        for part, (_, more) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(more).tobytes()], pa.binary())], ["part", "bits"])

    merged = docs.select("text").mapInArrow(slots, "part int, slots binary").repartition("part").mapInArrow(twice, "part int, bits binary")
    table = np.zeros((parts, (1 << PART_BITS) // 8), np.uint8)
    for part, bits in merged.toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def join_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and touching spans of the same owner; they come sorted by owner and start."""
    if not len(owner):
        return owner, start, end
    # Owners are kept apart by an offset larger than any position.
    shift = (np.cumsum(np.concatenate([[0], owner[1:] != owner[:-1]]))).astype(np.int64) << 32
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(owner) - 1]])
    return owner[new], start[new], reach[last] - shift[last]


SPANS = "id long, twin long, start int, end int"


def places(docs: DataFrame, length: int, table: np.ndarray) -> DataFrame:
    """Places whose gram may occur twice: id, twin, start, end, at (of the gram), gram and around (hashes).

    Of a place that repeats an earlier one of the same block of texts only the span is kept, with `at` null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    reach = length - GRAM

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            at, grams = anchors(data, bounds, length)
            slot = (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            seen = (shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
            at, grams = at[seen], grams[seen]
            if not len(at):
                continue
            text = np.searchsorted(bounds, at, "right") - 1
            begin, end = np.maximum(bounds[text], at - reach), np.minimum(bounds[text + 1], at + length)
            ids, twins = batch.column("id").to_numpy(), batch.column("twin").to_numpy()
            _, document = np.unique(np.rec.fromarrays([ids, twins]), return_inverse=True)
            where = (document[text].astype(np.int64) << 32) + begin - bounds[text]
            # The offset of the gram is part of the key: equal bytes with another gram in the middle are other places.
            key = span_hashes(data, begin, end) ^ (at - begin).astype(np.uint64)
            order = np.lexsort((where, key))
            runs = np.flatnonzero(np.concatenate([[True], key[order[1:]] != key[order[:-1]]]))
            again = np.empty(len(at), bool)
            again[order] = where[order] > np.repeat(where[order[runs]], np.diff(np.append(runs, len(order))))
            owner, start, stop = join_spans(text[again], begin[again], end[again])
            known = np.append(np.zeros((~again).sum(), bool), np.ones(len(owner), bool))
            text, start, stop = (np.concatenate(x) for x in ((text[~again], owner), (begin[~again], start), (end[~again], stop)))
            at, grams, key = (np.concatenate([x[~again], np.zeros(len(owner), x.dtype)]) for x in (at, grams, key))
            columns = [start - bounds[text], stop - bounds[text], at - bounds[text]]
            columns = [pa.array(x.astype(np.int32), mask=known if k == 2 else None) for k, x in enumerate(columns)]
            # Known spans have no gram; their documents spread them over the partitions.
            grams = np.where(known, mix(twins[text].view(np.uint64)), grams).view(np.int64)
            columns = [pa.array(ids[text]), pa.array(twins[text]), *columns, pa.array(grams), pa.array(key.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "twin", "start", "end", "at", "gram", "around"])

    return docs.mapInArrow(gather, f"{SPANS}, at int, gram long, around long")


def whole_chunks(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Put batches sorted by `column` together to tables of at least `rows` rows that split no value of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.num_rows for b in held) >= rows:
            other = pc.not_equal(batch.column(column), held[-1].column(column)[-1])
            change = pc.index(other, True).as_py()
            if change >= 0:
                yield pa.Table.from_batches([*held, batch.slice(0, change)])
                held, batch = [], batch.slice(change)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def match_places(found: DataFrame) -> DataFrame:
    """Spans of places that repeat an earlier one (`at` null), and places whose gram also stands among other bytes."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_chunks(batches, "gram", CONTEXTS):
            gram, around, ids, twins, start, end = (rows[c].to_numpy() for c in ("gram", "around", "id", "twin", "start", "end"))
            known = rows["at"].is_null().to_numpy()
            new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
            new_place = new_gram | np.concatenate([[True], around[1:] != around[:-1]])
            place = np.maximum.accumulate(np.where(new_place, np.arange(len(gram)), 0))
            same = (ids == ids[place]) & (twins == twins[place]) & (start == start[place])
            again = known | ~same
            first = np.flatnonzero(~again & (place == np.arange(len(gram))))
            runs = np.flatnonzero(new_gram)
            kinds = np.add.reduceat(new_place.astype(int), runs)
            first = first[np.repeat(kinds, np.diff(np.append(runs, len(gram))))[first] > 1]
            for pick in (np.flatnonzero(again), first):
                at = rows["at"].take(pa.array(pick)) if pick is first else pa.nulls(len(pick), pa.int32())
                at = at.combine_chunks() if isinstance(at, pa.ChunkedArray) else at
                yield pa.RecordBatch.from_arrays([*(pa.array(x[pick]) for x in (ids, twins, start, end)), at], ["id", "twin", "start", "end", "at"])

    rows = found.repartition("gram").sortWithinPartitions("gram", "around", "id", "twin", "start")
    return rows.mapInArrow(match, f"{SPANS}, at int")


def fetch_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of places (id, twin, start, end, at) and the first ones of their grams: id, twin, start, end, lead, around."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            lists = batch.column("places")
            counts, inner = np.diff(lists.offsets.to_numpy()), lists.flatten()
            text = np.repeat(np.arange(batch.num_rows), counts)
            start, end, at = (inner.field(k).to_numpy().astype(np.int64) for k in range(3))
            raw, base = data.tobytes(), bounds[text]
            around = [raw[a:b] for a, b in zip((base + start).tolist(), (base + end).tolist())]
            lead = [raw[a : a + 16] for a in (base + at).tolist()]
            owner = pa.array(text)
            columns = [batch.column("id").take(owner), batch.column("twin").take(owner), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lead, pa.binary()), pa.array(around, pa.binary())], ["id", "twin", "start", "end", "lead", "around"])

    listed = wanted.groupBy("id", "twin").agg(F.collect_list(F.struct("start", "end", "at")).alias("places"))
    return texts.join(listed, ["id", "twin"]).mapInArrow(fetch, f"{SPANS}, lead binary, around binary")


def later_spans(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the strings among `rows` that also start earlier in the corpus."""
    rows = rows.combine_chunks().sort_by([("id", "ascending"), ("twin", "ascending"), ("start", "ascending")])
    ids, twins, start = (rows[c].to_numpy() for c in ("id", "twin", "start"))
    around = rows["around"].combine_chunks()
    around = around.chunk(0) if isinstance(around, pa.ChunkedArray) else around
    bounds = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    counts = np.diff(bounds) - length + 1
    place = np.repeat(np.arange(len(ids)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = span_hashes(data, bounds[place] + offset, bounds[place] + offset + length)
    document = np.cumsum(np.concatenate([[0], (ids[1:] != ids[:-1]) | (twins[1:] != twins[:-1])]))
    where = (document[place].astype(np.int64) << 32) + start[place] + offset
    order = np.argsort(suffix, kind="stable")
    runs = np.flatnonzero(np.concatenate([[True], suffix[order[1:]] != suffix[order[:-1]]]))
    earliest = np.repeat(np.minimum.reduceat(where[order], runs), np.diff(np.append(runs, len(order))))
    later = np.zeros(len(order), bool)
    later[order] = where[order] > earliest
    later = np.sort(where[later])
    owner, begin, end = join_spans(later >> 32, later & 0xFFFFFFFF, (later & 0xFFFFFFFF) + length)
    row = np.searchsorted(document, owner)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row]), pa.array(twins[row]), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "twin", "start", "end"]
    )


def compare_places(found: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each range of leading bytes and return the spans that start earlier elsewhere."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_chunks(batches, "lead", CONTEXTS):
            yield later_spans(rows, length)

    ranged = found.repartitionByRange("lead").sortWithinPartitions("lead")
    return ranged.mapInArrow(compare, SPANS)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of `length` bytes which also starts earlier in the corpus.

    `docs` needs doc_id and text (as UTF-8 bytes); other columns are ignored. Earlier means in a document with a smaller
    doc_id, or further to the front of the same one. Strings are judged on the input, so overlaps count. Returns one row per input row:
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes, which may cut a character). Null
    and short texts keep everything. Rows without doc_id come last. Rows that repeat a whole document count as that one
    document; of different texts with one doc_id, an arbitrary but fixed one comes first.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("twin"))
    matched = match_places(places(docs.select("id", "twin", "text"), length, repeated_grams(docs, length)))
    edges = compare_places(fetch_bytes(docs, matched.where("at is not null")), length)
    removed = matched.where("at is null").drop("at").unionByName(edges)
    removed = removed.groupBy("id", "twin").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            sizes, lost, runs, kept = np.diff(bounds), [], [], []
            for first, last, spans in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column("spans")):
                stay, n = data[first:last], 0
                if spans.is_valid:
                    start, end = (spans.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                    _, start, end = join_spans(np.zeros(len(start), int), start, end)
                    edge = np.zeros(last - first + 1, np.int8)
                    edge[start] += 1
                    edge[end] -= 1
                    stay, n = stay[np.cumsum(edge[:-1]) == 0], len(start)
                kept.append(stay.tobytes())
                lost.append(last - first - len(stay))
                runs.append(n)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(lost, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(removed, ["id", "twin"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
