"""Near-duplicate documents through a forest of sorted MinHash signatures.

Every distinct shingle set gets a signature. The forest sorts the signatures in several orders, each starting at
another component, so texts that are alike stand close together in some order. Within an order two texts are
candidates if their longest common prefix is deep enough for the distance between them: the more crowded a region,
the deeper the prefix it asks for. Candidates are confirmed on their full shingle sets, and confirmed links make
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.components import components
from loomwork.llm.idfilter import key_filter, maybe_in
from loomwork.llm.scan import blocks, mix, shingle_sets

SIGNATURE = 96  # components of a signature, one byte each
STEP = 4  # each order starts this many components after the one before, so there are SIGNATURE / STEP orders
NEAR = 16  # within this distance in an order a prefix of STEP components is enough; each doubling asks for one more
MARGIN = 0.17  # about four standard errors of the likeness that two signatures estimate


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets) and MinHash signature of every text."""
    seeds = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    factors = mix(seeds) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            sizes, hashes, signs = [], [], []
            for shingles in shingle_sets(data, bounds, words):
                sizes.append(len(shingles))
                low = np.full(SIGNATURE, np.iinfo(np.uint64).max)
                for k in range(0, len(shingles), 2048):
                    part = (shingles[k : k + 2048, None] ^ seeds) * factors
                    low = np.minimum(low, part.min(0))
                sums = [mix(shingles).sum(dtype=np.uint64), mix(shingles ^ seeds[0]).sum(dtype=np.uint64)]
                hashes.append(np.array(sums, np.uint64).tobytes() if len(shingles) else None)
                signs.append((mix(low) >> np.uint64(56)).astype(np.uint8).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_hash binary, signature binary")


def forest_links(tree: np.ndarray, signs: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs (positions and estimated likeness) among signatures sorted by tree and signature.

    The longest common prefix of two sorted rows is the smallest one between neighbours on the way, so it is carried
    from one distance to the next. Rows that are surely connected already are not compared again, and of equal
    signatures only the first takes part.
    """
    same = np.zeros(len(signs), bool)
    same[1:] = (tree[1:] == tree[:-1]) & (signs[1:] == signs[:-1]).all(1)
    copies, own = np.flatnonzero(same), np.flatnonzero(~same)
    found = [(copies - 1, copies, np.ones(len(copies)))]
    tree, signs = tree[own], signs[own]
    n = len(own)
    differs = np.concatenate([signs[1:] != signs[:-1], np.ones((max(0, n - 1), 1), bool)], 1)
    shared = np.where(tree[1:] == tree[:-1], differs.argmax(1), 0)
    group = np.arange(n)

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    rows, prefix, gap = np.arange(max(0, n - 1)), shared, 1
    while len(rows):
        deep = prefix >= STEP + max(0, int(np.ceil(np.log2(gap / NEAR))))
        rows, prefix = rows[deep], prefix[deep]
        apart = rows[group[rows] != group[rows + gap]]
        parts = np.array_split(apart, len(apart) // 65536 + 1)
        alike = np.concatenate([(signs[x] == signs[x + gap]).mean(1) for x in parts])
        alike = (alike - 1 / 256) / (1 - 1 / 256)  # equal bytes by chance
        near = alike >= similarity - MARGIN
        found.append((own[apart[near]], own[apart[near] + gap], alike[near]))
        for i in apart[alike >= similarity + MARGIN / 2].tolist():
            a, b = top(i), top(i + gap)
            group[max(a, b)] = min(a, b)
        while (group != group[group]).any():
            group = group[group]
        gap += 1
        inside = rows + gap < n
        rows, prefix = rows[inside], prefix[inside]
        prefix = np.minimum(prefix, shared[rows + gap - 1])
    left, right, alike = (np.concatenate(x) for x in zip(*found))
    return left, right, alike


def candidates(signed: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs a < b of ids that stand close in some order, with their estimated likeness."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        signs = np.frombuffer(b"".join(table["sorted"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        ids = table["id"].to_numpy()
        left, right, alike = forest_links(table["tree"].to_numpy(), signs, similarity)
        a, b = np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(alike)], ["a", "b", "alike"])

    shift = F.col("tree") * STEP
    rotated = F.concat(F.expr(f"substring(signature, tree * {STEP} + 1)"), F.expr(f"substring(signature, 1, tree * {STEP})"))
    orders = signed.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(SIGNATURE // STEP - 1))).alias("tree"))
    orders = orders.select("id", "tree", F.when(shift > 0, rotated).otherwise(F.col("signature")).alias("sorted"))
    orders = orders.repartitionByRange("tree", "sorted", "id").sortWithinPartitions("tree", "sorted", "id")
    return orders.mapInArrow(link, "a long, b long, alike double").groupBy("a", "b").agg(F.max("alike").alias("alike"))


def confirm(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Keep the pairs whose full shingle sets have the similarity."""
    percent = round(100 * similarity)
    wanted = key_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    texts = maybe_in(docs.where("doc_id is not null"), "doc_id", wanted)
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches, "text_a"):
            left = list(shingle_sets(data, bounds, words))
            right = [s for _, d, o in blocks([batch], "text_b") for s in shingle_sets(d, o, words)]
            common = np.array([len(np.intersect1d(x, y, True)) for x, y in zip(left, right)])
            union = np.array([len(x) + len(y) for x, y in zip(left, right)]) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.75) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of at least `similarity`.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id that can be reached over links), kept (doc_id = component_id). Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that repeat a doc_id get the answer of their own
    text. A row without doc_id is kept with its component_id null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = signatures(docs, words).checkpoint()
    classes = signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash")
    classes = classes.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    pairs = candidates(classes.select("id", "signature"), similarity).checkpoint()
    # One likely link for each document joins most groups; only candidates between groups are left to compare then.
    likely = pairs.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a"))
    links = confirm(likely, docs, words, similarity).checkpoint()
    joined = components(links)
    rest = pairs.join(likely, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        rest = rest.join(joined.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    rest = rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b").checkpoint()
    if not rest.isEmpty():
        more = confirm(rest, docs, words, similarity)
        joined = components(links.unionByName(more))
    roots = classes.select("set_hash", "id").join(joined.withColumnRenamed("node", "id"), "id", "left")
    roots = roots.select("set_hash", F.coalesce("root", "id").alias("root"))
    found = signed.select("doc_id", "n_shingles", "set_hash").join(roots, "set_hash", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.75) -> DataFrame:
    """Return `docs` with one document of each group that `near_duplicates` finds: the one with the smallest doc_id."""
    dropped = near_duplicates(docs, words, similarity).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
