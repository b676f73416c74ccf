"""Document fingerprints that add up: a homomorphic multiset hash of a text's passages.

Each passage (a stretch up to a line break or the end of a sentence) is hashed to a wide vector of plus and minus ones,
and a text's fingerprint is the sum of its passages' vectors modulo 2 ** 32. The order of passages does not matter, and
a passage is inserted or deleted by adding or subtracting its vector. Two fingerprints differ by the vectors of the
passages that the texts do not share, so the length of the difference tells how much they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 128  # components of a fingerprint; two sums of bits share one 64-bit number while they are added up
PASSAGE_END = r"\n+|(?<=[.!?])[\x20\x09]+"


def passages(text: Column) -> Column:
    """The passages of a text; an empty text has none."""
    return F.filter(F.split(text, PASSAGE_END), lambda p: p != "")


def passage_sums(passage: str) -> list[Column]:
    """Aggregates that add up the bits of the passages' hashes: two bits of a hash, 32 apart, in each sum."""
    hashes = [F.xxhash64(F.lit(k), passage) for k in range(WIDTH // 64)]
    bits = [F.shiftrightunsigned(h, j).bitwiseAND(F.lit(0x0000000100000001)) for h in hashes for j in range(32)]
    return [F.coalesce(F.sum(F.when(F.col(passage).isNotNull(), b)), F.lit(0)).alias(f"s{k}") for k, b in enumerate(bits)]


def components(count: str) -> Column:
    """The signed sums behind the counted bits, modulo 2 ** 32."""
    halves = [x for k in range(WIDTH // 2) for x in (F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(f"s{k}", 32))]
    return F.array(*((2 * x - F.col(count)).bitwiseAND(F.lit(0xFFFFFFFF)) for x in halves))


def add(left: Column, right: Column) -> Column:
    """Fingerprint of the passages of both; use `subtract` to take passages out again."""
    return F.zip_with(left, right, lambda x, y: (x + y).bitwiseAND(F.lit(0xFFFFFFFF)))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: (x - y).bitwiseAND(F.lit(0xFFFFFFFF)))


def squared(vector: Column) -> Column:
    """Mean square of a fingerprint's signed components: an estimate of the squared passage counts."""
    signed = F.transform(vector, lambda x: F.when(x >= 2**31, x - 2**32).otherwise(x).cast("double"))
    return F.aggregate(signed, F.lit(0.0), lambda a, x: a + x * x) / WIDTH


def likeness(left: Column, right: Column) -> Column:
    """About the share of passages that two texts have in common, 0 to 1; equal fingerprints give 1."""
    both = squared(left) + squared(right)
    return F.when(left == right, 1.0).when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - squared(subtract(left, right)) / both)))


def as_text(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key and `vector` for every row of `docs`; rows with equal keys are added up, null texts have no passages."""
    parts = docs.select(key, F.explode_outer(passages(F.col(text))).alias("passage"))
    summed = parts.groupBy(key).agg(F.count("passage").alias("n"), *passage_sums("passage"))
    return summed.select(key, components("n").alias("vector"))


def in_order(docs: DataFrame) -> DataFrame:
    """Place each document of (doc_id, text) beside the next one in descending order of doc_id: row, next_text.

    The ids are cut into ranges at their quantiles, so each range is sorted in a task of its own, and the last row of a
    range takes its neighbour from a small table of the ranges' first rows. The last document is followed by the first.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.select("doc_id").approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)))
    below = F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < F.col("doc_id"))
    docs = docs.withColumn("range", F.size(below))
    order = Window.partitionBy("range").orderBy(F.desc("doc_id"), "text")
    rows = docs.withColumn("row", F.row_number().over(order)).withColumn("below", F.lead("text").over(order)).withColumn("last", F.lead("range").over(order).isNull())
    # Bitwise negation turns the order of the ids around; equal ids are in the order of their texts.
    last_first = F.struct(F.bitwise_not(F.coalesce("doc_id", F.lit(-(2**63)))), "text")
    heads = docs.groupBy("range").agg(F.min(last_first)["text"].alias("head"))
    first = Window.orderBy(F.desc("range"))
    around = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.coalesce(F.lead("head").over(first), F.first("head").over(around)).alias("head"))
    rows = rows.join(heads, "range")
    return rows.withColumn("next_text", F.when(F.col("last"), F.col("head")).otherwise(F.col("below"))).drop("below", "head", "last")


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, to see how far fingerprints tell edits from other texts.

    In the edited text the last half of the characters gives way to as many from the start of the next document (by
    descending doc_id). Returns one row per input row of `docs` (doc_id, text): doc_id, n_chars, edited_sha256, the two
    fingerprints, near_edited and near_next: likeness to the edited text and to the next document. A null text counts as
    empty; rows without doc_id come last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = in_order(docs).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    texts = F.array(*(F.struct(F.lit(k).alias("which"), t.alias("text")) for k, t in enumerate((F.col("text"), edited, F.col("next_text")))))
    keys = ["range", "row", "doc_id", "n_chars"]
    texts = rows.select(*keys, F.explode(texts).alias("t")).select(*keys, "t.*")
    digest = F.when(F.col("which") == 1, F.sha2("text", 256))
    parts = texts.select(*keys, "which", digest.alias("sha256"), F.explode_outer(passages(F.col("text"))).alias("passage"))
    summed = parts.groupBy(*keys, "which", "sha256").agg(F.count("passage").alias("n"), *passage_sums("passage"))
    found = summed.select(*keys, "which", "sha256", components("n").alias("vector")).groupBy(*keys)
    pick = [F.max(F.when(F.col("which") == k, F.col("vector"))).alias(v) for k, v in enumerate(("own", "edited", "next"))]
    return found.agg(F.max("sha256").alias("edited_sha256"), *pick).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
