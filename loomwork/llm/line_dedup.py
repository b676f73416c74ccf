"""Removal of lines that repeat an earlier line of the corpus, by an exact set-similarity join.

A line is the set of its words. Lines with equal sets form a class, and only the classes' first lines are compared. Each
orders its words by rarity and offers only its rarest ones, as many as it must have in common with any match. Lines that
share such a word are candidates if their lengths, the word's places in both and a bit sketch of both sets allow enough
common words. Candidates are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.idfilter import BITS, key_filter, maybe_in
from loomwork.llm.scan import blocks, mix, span_hashes, word_spans

SLOTS, PARTS = 1 << 20, 64  # words are counted in a table of fixed size; words that share a slot count together
SHORT = 64  # words of a line for which a sketch of 64 bits is enough
FIRST = 4  # candidates that a line is verified with before any more are looked for


def line_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a block, the running number of its line, and where each text's lines begin among these."""
    starts, ends = word_spans(data, bounds)
    breaks = np.flatnonzero(data == 10)
    # The n-th text of a block starts a line of its own.
    line = np.searchsorted(breaks, starts) + np.searchsorted(bounds, starts, "right") - 1
    return span_hashes(data, starts, ends), line, np.searchsorted(breaks, bounds[:-1]) + np.arange(len(bounds) - 1)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How common the words of each slot are, on a logarithmic scale of 256 steps. The driver receives one number per slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for _, data, bounds in blocks(batches):
            total += np.bincount((line_words(data, bounds)[0] & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        parts = [part.astype(np.int32).tobytes() for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        for part, counts in sums.items():
            level = np.minimum(255, 6 * np.log2(counts + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["part", "counts"])

    table = np.zeros((PARTS, SLOTS // PARTS), np.uint8)
    for part, level in docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, counts binary").toLocalIterator():
        table[part] = np.frombuffer(level, np.uint8)
    return table.reshape(-1)


def line_sets(docs: DataFrame, least: int, similarity: float, levels: np.ndarray | None, asked: np.ndarray | None = None) -> DataFrame:
    """Every line with at least `least` different words: id, twin, line, klass (equal for equal word sets).

    With the words' `levels` also n (different words), rarest (hashes of the words it offers) and a sketch of 128 bits.
    With a filter of `asked` words, words outside it are offered as 0, and lines that have none inside it are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    wanted = docs.sparkSession.sparkContext.broadcast(asked)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            word, line, first = line_words(data, bounds)
            if levels is None:
                order = np.lexsort((word, line))
            else:
                rank = (shared.value[(word & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (word >> np.uint64(8))
                order = np.lexsort((rank, line))
            word, line = word[order], line[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
            word, line = word[new], line[new]
            runs = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, int)
            sizes = np.diff(np.append(runs, len(line)))
            if not len(runs):
                continue
            klass = mix(np.add.reduceat(mix(word), runs)).astype(np.int64)
            keep = np.flatnonzero(sizes >= least)
            text = np.searchsorted(first, line[runs[keep]], "right") - 1
            columns = {
                "id": batch.column("id").take(pa.array(text)), "twin": batch.column("twin").take(pa.array(text)),
                "line": pa.array((line[runs[keep]] - first[text]).astype(np.int32)), "klass": pa.array(klass[keep]),
            }
            if levels is not None:
                n = sizes[keep]
                offered = n - np.ceil(similarity * n - 1e-9).astype(int) + 1
                at = np.repeat(runs[keep] - np.cumsum(offered) + offered, offered) + np.arange(offered.sum())
                rare = np.maximum(word[at] >> np.uint64(32), np.uint64(1)).astype(np.uint32)  # 0 means none
                # One word more or less already makes a very short line too different: only equal sets match it.
                rare[np.repeat(n < similarity * (n + 1) - 1e-9, offered)] = 0
                if asked is not None:
                    slot = rare & np.uint32(BITS - 1)
                    rare = np.where((wanted.value[slot >> 5] >> (slot & 31)) & 1, rare, np.uint32(0))
                ends = np.cumsum(offered)
                some = np.add.reduceat(rare > 0, ends - offered, dtype=int) > 0 if len(ends) else np.zeros(0, bool)
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(rare.view(np.int32)))
                bit = np.uint64(1) << (word >> np.uint64(20) & np.uint64(63))
                # Half the sketch is enough for short lines; the other stays zero and takes no room. A long line's
                # halves add up to the sketch that a short one has.
                half = (word >> np.uint64(26) & np.uint64(1)).astype(bool) & np.repeat(sizes > SHORT, sizes)
                sketch = [np.bitwise_xor.reduceat(np.where(half == side, bit, np.uint64(0)), runs)[keep].view(np.int64) for side in (False, True)]
                columns |= {"n": pa.array(n.astype(np.int32)), "rarest": rare, "low": pa.array(sketch[0]), "high": pa.array(sketch[1])}
            found = pa.RecordBatch.from_pydict(columns)
            yield found if asked is None else found.filter(pa.array(some))

    more = "" if levels is None else ", n int, rarest array<int>, low long, high long"
    return docs.select("id", "twin", "text").mapInArrow(scan, f"id long, twin long, line int, klass long{more}")


HASH_BYTES = 5  # of each word that are compared when two lines are verified
PLACE = "struct<id:long,line:int>"  # where a class's first line stands


def place_slot(id: Column, line: Column) -> Column:
    """A place's bit in a filter; `candidates` computes the same with NumPy."""
    return F.pmod(id.bitwiseXOR(F.shiftleft(line.cast("long"), 20)), F.lit(BITS))


def candidates(firsts: DataFrame, similarity: float, limit: int | None, asking: np.ndarray | None = None) -> DataFrame:
    """Pairs of places (later, earlier) whose lines may be similar, and how alike their sketches are.

    `firsts` has id, line, n, rarest, low and high. With a filter of `asking` places only lines inside it look for
    partners. With a limit a line stops at so many candidates per word; if it does, a row without `earlier` names the
    `word` for which there may be others. Offers are by far the most rows to be shuffled, so they carry no class hash: the
    place is enough to find the class again.
    """
    share = similarity / (1 + similarity)
    wanted = firsts.sparkSession.sparkContext.broadcast(asking)

    def look_back(rows: pa.Table) -> pa.RecordBatch:
        word, shape = rows["word"].to_numpy(), rows["shape"].to_numpy()
        n, place = shape >> 16, shape & 65535
        low, high = (rows[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        begin = np.maximum.accumulate(np.where(np.concatenate([[True], word[1:] != word[:-1]]), np.arange(len(word)), 0))
        found, count = [], np.zeros(len(word), np.int32)
        ids, lines = rows["id"].to_numpy(), rows["line"].to_numpy()
        active, gap = np.arange(len(word)), 1
        if asking is not None:
            slot = (ids ^ (lines.astype(np.int64) << 20)) & (BITS - 1)
            active = np.flatnonzero((wanted.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1)
        while len(active := active[active - gap >= begin[active]]):
            other = active - gap
            short, long = np.minimum(n[active], n[other]), np.maximum(n[active], n[other])
            fits = short >= similarity * long
            now, other = active[fits], other[fits]
            needed = np.ceil(share * (n[now] + n[other]) - 1e-9)
            possible = np.minimum(n[now] - place[now], n[other] - place[other])
            split = np.minimum(n[now], n[other]) > SHORT
            a, b = low[now] ^ low[other], high[now] ^ high[other]
            differ = np.where(split, np.bitwise_count(a).astype(int) + np.bitwise_count(b), np.bitwise_count(a ^ b))
            common = (n[now] + n[other] - differ) // 2
            fits = (possible >= needed) & (common >= needed)
            found.append((now[fits], other[fits], (common / (n[now] + n[other] - common))[fits]))
            if limit is not None:
                count[now[fits]] += 1
                active = active[count[active] < limit]
            gap += 1
        later, earlier, alike = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        cut = np.flatnonzero(count >= limit) if limit is not None else np.zeros(0, int)
        later, earlier = np.append(later, cut), np.append(earlier, cut)
        alone = np.arange(len(later)) >= len(later) - len(cut)
        places = [
            pa.StructArray.from_arrays([pa.array(ids[x]), pa.array(lines[x])], ["id", "line"], mask=pa.array(none))
            for x, none in ((later, np.zeros(len(later), bool)), (earlier, alone))
        ]
        alike = np.append(alike, np.zeros(len(cut))).astype(np.float32)
        return pa.RecordBatch.from_arrays([*places, pa.array(word[later], mask=~alone), pa.array(alike)], ["later", "earlier", "word", "alike"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            word = batch.column("word").to_numpy()
            if held and sum(b.num_rows for b in held) > 200_000 and len(word):
                changes = np.flatnonzero(word != held[-1].column("word")[-1].as_py())
                if len(changes):
                    yield look_back(pa.Table.from_batches([*held, batch.slice(0, int(changes[0]))]))
                    held, batch = [], batch.slice(int(changes[0]))
            if batch.num_rows:
                held.append(batch)
        if held:
            yield look_back(pa.Table.from_batches(held))

    offers = firsts.select("id", "line", "n", "low", "high", F.posexplode("rarest").alias("place", "word")).where("word <> 0")
    # A place beyond 65535 may count as that one: the filter on places then only lets more through.
    shape = F.col("n").cast("long") * 65536 + F.least("place", F.lit(65535))
    offers = offers.select("word", shape.alias("shape"), "id", "line", "low", "high")
    rows = offers.repartition("word").sortWithinPartitions("word", "id", "line", "low", "high")
    pairs = rows.mapInArrow(link, f"later {PLACE}, earlier {PLACE}, word int, alike float")
    return pairs.groupBy("later", "earlier", "word").agg(F.max("alike").alias("alike"))


def verify(pairs: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """For the later class of each pair whether it is similar to the earlier one, by their full word sets: klass, later, similar.

    Where texts share a doc_id, a place stands for the lines of them all, and each is compared.
    """
    ends = pairs.select(F.explode(F.array("later", "earlier")).alias("place")).select("place.*").distinct()
    wanted = classes.join(ends, ["id", "line"]).groupBy("id", "twin").agg(F.collect_list(F.struct("line", "klass")).alias("lines")).checkpoint()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            word, line, first = line_words(data, bounds)
            text, lines, classes, words = [], [], [], []
            for row, (base, listed) in enumerate(zip(first.tolist(), batch.column("lines").to_pylist())):
                for asked in listed:
                    a, b = np.searchsorted(line, [base + asked["line"], base + asked["line"] + 1])
                    text.append(row)
                    lines.append(asked["line"])
                    classes.append(asked["klass"])
                    hashes = np.unique(word[a:b] & np.uint64((1 << 8 * HASH_BYTES) - 1))
                    words.append(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes())
            text = pa.array(text, pa.int64())
            place = pa.StructArray.from_arrays([batch.column("id").take(text), pa.array(lines, pa.int32())], ["id", "line"])
            columns = [place, batch.column("twin").take(text), pa.array(classes, pa.int64()), pa.array(words, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["place", "twin", "klass", "words"])

    def hashes(words: bytes) -> np.ndarray:
        whole = np.zeros((len(words) // HASH_BYTES, 8), np.uint8)
        whole[:, :HASH_BYTES] = np.frombuffer(words, np.uint8).reshape(-1, HASH_BYTES)
        return whole.view(np.uint64)[:, 0]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for before, a, b in zip(*(batch.column(c).to_pylist() for c in ("before", "a", "b"))):
                x, y = hashes(a), hashes(b)
                common = len(np.intersect1d(x, y, True))
                similar.append(before and common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("klass"), batch.column("later"), pa.array(similar, pa.bool_())], ["klass", "later", "similar"])

    texts = maybe_in(docs.select("id", "twin", "text"), "twin", key_filter(wanted, "twin")).dropDuplicates(["id", "twin"])
    sets = texts.join(wanted, ["id", "twin"]).select("id", "twin", "text", "lines").mapInArrow(read, f"place {PLACE}, twin long, klass long, words binary")
    # Both ends take the same columns, so that Spark computes and shuffles the sets only once.
    ends = {end: sets.select(F.col("place").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("twin", "klass", "words"))) for end in ("later", "earlier")}
    sides = pairs.select("later", "earlier").join(ends["later"], "later").join(ends["earlier"], "earlier")
    before = F.struct("earlier.id", "twin_earlier", "earlier.line") < F.struct("later.id", "twin_later", "later.line")
    before &= F.col("klass_earlier") != F.col("klass_later")
    judged = sides.select(F.col("klass_later").alias("klass"), "later", before.alias("before"), F.col("words_later").alias("a"), F.col("words_earlier").alias("b")).mapInArrow(compare, f"klass long, later {PLACE}, similar boolean")
    return judged.groupBy("klass", "later").agg(F.max("similar").alias("similar"))


def similar_classes(pairs: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Classes (klass) that are similar to an earlier one. Each tries its likeliest partner first and, if that fails, all others."""
    likely = pairs.groupBy("later").agg(F.max_by("earlier", F.struct("alike", "earlier")).alias("earlier")).checkpoint()
    judged = verify(likely, classes, docs, similarity).checkpoint()
    failed = judged.where("not similar").select("later").distinct()
    rest = pairs.select("later", "earlier").join(failed, "later", "left_semi").join(likely, ["later", "earlier"], "left_anti").checkpoint()
    return judged.unionByName(verify(rest, classes, docs, similarity)).where("similar").select("klass").distinct()


def find_repeats(docs: DataFrame, similarity: float, least: int) -> DataFrame:
    """Line numbers to remove from each text with any: id, twin, removed."""
    lines = line_sets(docs, least, similarity, None).checkpoint()
    first = F.min(F.struct("id", "twin", "line")).alias("first")
    classes = lines.groupBy("klass").agg(first, F.count("*").alias("size")).select("klass", "first.*", "size").checkpoint()
    levels = word_counts(docs)
    # Reading the texts once more takes less than keeping every line's words. Equal sets offer the same words.
    first = F.min(F.struct("id", "twin", "line", "n", "low", "high", "rarest")).alias("first")
    firsts = line_sets(docs, least, similarity, levels).groupBy("klass").agg(first).select("first.*")
    found = candidates(firsts, similarity, FIRST).checkpoint()
    pairs, cut = found.where("earlier is not null"), found.where("earlier is null").select("later.*", "word")
    similar = similar_classes(pairs, classes, docs, similarity).checkpoint()
    # Lines that had more candidates than were looked at, none of them similar, are compared with all that share the word.
    unsure = classes.join(cut, ["id", "line"]).join(similar, "klass", "left_anti").select("id", "line", "word").checkpoint()
    if not unsure.isEmpty():
        words = key_filter(unsure, "word", F.pmod("word", F.lit(BITS)))
        asking = key_filter(unsure, "id", place_slot(F.col("id"), F.col("line")))
        firsts = line_sets(docs, least, similarity, levels, words).groupBy("klass").agg(first).select("first.*")
        others = candidates(firsts, similarity, None, asking).join(pairs, ["later", "earlier"], "left_anti").checkpoint()
        similar = similar.unionByName(similar_classes(others, classes, docs, similarity)).distinct().checkpoint()
    # Most lines are the only one of their class and similar to none: they need not be looked up.
    touched = key_filter(classes.where("size > 1").select("klass").unionByName(similar), "klass")
    kept = maybe_in(classes, "klass", touched).join(similar, "klass", "left_anti").select("id", "twin", "line")
    gone = maybe_in(lines, "klass", touched).join(kept, ["id", "twin", "line"], "left_anti")
    return gone.groupBy("id", "twin").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def with_keys(docs: DataFrame) -> DataFrame:
    """Give every row its place in the corpus (id, twin) and its text, and put all its columns into `row`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), text.alias("text"))
    return keyed.withColumn("twin", F.xxhash64("text"))


def repeated_lines(docs: DataFrame, similarity: float = 0.75, least: int = 1) -> DataFrame:
    """Find the lines whose word sets have a Jaccard similarity of at least `similarity` to an earlier line.

    `docs` needs doc_id and text; other columns are ignored. Earlier means in a document with a smaller doc_id or further
    up in the same one; lines that are removed themselves count too. Lines with fewer than `least` different words stay,
    and so do blank ones. Returns one row per input row: doc_id, n_lines and removed (line numbers from 0). Null and empty
    texts have nothing to remove. Rows without doc_id come last; rows that repeat a whole document count as that one
    document.
    """
    docs = with_keys(docs.select("doc_id", "text"))
    sizes = docs.select("row.doc_id", "id", "twin", F.size(F.split("text", "\n")).alias("n_lines"))
    found = sizes.join(find_repeats(docs, similarity, least), ["id", "twin"], "left")
    return found.select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.75, least: int = 1) -> DataFrame:
    """Return `docs` with the lines that `repeated_lines` finds taken out of `text`, and n_chars, if there, counted anew.

    A document goes if no word of it is left. All other rows and columns stay as they are.
    """
    keyed = with_keys(docs)
    found = keyed.join(find_repeats(keyed, similarity, least), ["id", "twin"], "left")
    stay = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    found = found.select("row", F.col("removed").isNotNull().alias("cut"), F.when(F.col("removed").isNotNull(), stay).alias("rest"))
    found = found.where(~F.col("cut") | F.col("rest").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return found.select(*(F.when(F.col("cut"), new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
