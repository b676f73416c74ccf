"""Mix sources to target weights along a low-discrepancy schedule.

A source's documents are shuffled and laid end to end, and the stream is cut into blocks of equally many words. The source
takes block after block, starting over when the stream ends, until it has exactly its target. Its blocks stand at equal
distances over the whole schedule. Where between two of these steps they stand is a point of the golden-ratio sequence,
another one for each source, so every stretch of the schedule holds the sources in nearly their target proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOLDEN = 0.6180339887498949
SLOTS = 1 << 18  # a small corpus is cut into about this many blocks
BLOCK_WORDS = 4096  # blocks do not grow beyond this many words


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def spread(seed: int) -> Column:
    """Where a document stands in its source's shuffled order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def chunk_totals(rows: DataFrame, key: str, order: str, chunk: str, value: str) -> DataFrame:
    """Add `before`: the sum of `value` over earlier rows of the same key.

    Rows are first summed per chunk of the order, so a key with most of the rows is still spread over many tasks.
    """
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(key, chunk).agg(F.sum(value).alias("_sum"))
    chunks = chunks.select(key, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inner", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(chunks, [key, chunk]).withColumn("before", F.col("_start") + F.col("_inner")).drop("_start", "_inner")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of every source (key, source_size), from weights that repeat in the order of the sources.

    The sources share `share` times all words by weight. None gets over `most` times its size; what is above goes to the
    others by weight. The sources that end up full are those with the least room for their weight, so one running sum
    over the sources, ordered by that room, finds the level at which the others share.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy("key")) - 1)
    ranked = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("_room", most * F.col("source_size"))
    by_room = Window.orderBy(F.col("_room") / F.col("_weight"), "key")
    others = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("_room").over(filled), F.lit(0.0))
    # The level rises while sources fill up and falls after the last one that does.
    ranked = ranked.withColumn("_level", left / F.sum("_weight").over(others))
    target = F.least("_room", F.max("_level").over(every) * F.col("_weight"))
    return ranked.select("key", "source_size", target.alias("target"), ((F.col("_rank") + 0.5) * GOLDEN % 1.0).alias("offset"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of `docs` (doc_id, source, text; other columns are ignored).

    Returns the documents (row, doc_id, size, source_size, target) and the slices that the mix takes, in schedule order:
    slot (from 0 to 1), row, pass (0 the first time the source is read), first_word, n_words. `row` tells repeated
    doc_ids apart. Sources are ordered by code point, null last; a null source is a source of its own. Null and blank
    texts have no words and are never taken. The same documents give the same mix, however they are partitioned.
    """
    sized = docs.select(
        F.col("doc_id"), F.struct(F.col("source").isNull().alias("missing"), F.col("source").alias("name")).alias("key"),
        count_words(F.col("text")).alias("size"), spread(seed).alias("spread"),
    ).checkpoint()
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).checkpoint()
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    block = max(1, min(BLOCK_WORDS, round(words / SLOTS)))

    # Repeated rows share a hash; a running number among them keeps the order and the row names unique.
    twins = F.row_number().over(Window.partitionBy("spread", "doc_id", "key").orderBy("size"))
    laid = sized.withColumn("row", F.struct("spread", "doc_id", twins.alias("twin")))
    laid = laid.withColumn("_chunk", F.shiftright("spread", 52))  # 4096 chunks
    laid = chunk_totals(laid, "key", "row", "_chunk", "size").join(targets, "key").checkpoint()
    ends = F.col("before") + F.col("size")
    pieces = laid.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(before div {block}, (before + size - 1) div {block})")))
    start = F.greatest("before", F.col("block") * block)
    pieces = pieces.select(
        "block", "row", "source_size", "target", "offset", (start - F.col("before")).alias("first_word"),
        (F.least(ends, (F.col("block") + 1) * block) - start).alias("n_words"), start.alias("at"),
    )
    # The source's last slice ends where its target is reached.
    goal, size = F.round("target").cast("long"), F.col("source_size")
    taken = pieces.withColumn("goal", goal).withColumn("pass", F.explode(F.expr("sequence(0, greatest(0, goal - 1) div source_size)")))
    taken = taken.withColumn("n_words", F.least("n_words", F.col("goal") - F.col("pass") * size - F.col("at"))).where("n_words > 0")
    begin = F.col("block") * block
    length = F.least(F.lit(block), size - begin, F.col("goal") - F.col("pass") * size - begin)
    taken = taken.withColumn("slot", (F.col("pass") * size + begin + F.col("offset") * length) / F.col("goal"))
    return laid.select("row", "doc_id", "size", "source_size", "target"), taken.select("slot", "row", "pass", "first_word", "n_words")


def mixture(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of each document, repeats counted: doc_id, size, source_size, target, taken."""
    rows, slices = mix_sources(docs)
    taken = slices.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Return the documents of the mix in schedule order, with the columns of `docs`.

    A document that is read twice comes twice. The last one of a source may be cut where the target is reached; its words
    are then joined by single spaces. n_chars, if there, is counted anew. Rows that repeat a document share its slices.
    """
    _, slices = mix_sources(docs, seed=seed)
    taken = slices.groupBy("row", "pass").agg(F.min("slot").alias("slot"), F.sum("n_words").alias("n_words"), F.min("first_word").alias("first_word"))
    taken = taken.select(F.col("row.spread").alias("spread"), "slot", "n_words", "first_word")
    rows = docs.select(F.struct("*").alias("row"), spread(seed).alias("spread"), "text").dropDuplicates(["spread"])
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice(words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")), " ")
    mixed = rows.join(taken, "spread").withColumn("text", F.when(F.col("n_words") < count_words(F.col("text")), part).otherwise(F.col("text")))
    mixed = mixed.repartitionByRange("slot").sortWithinPartitions("slot", "spread")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
