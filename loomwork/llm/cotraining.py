"""Document quality from two views that teach each other: the words of a text, and facts about its page.

Both views start from the same labelled documents. In each round every view labels those of all other documents
that it is sure of, and the other view learns from them. At the end the two are calibrated together on labelled documents
that neither has seen, and score every document.

Both views are logistic models and share one weight vector, each with its own range of positions. So a pass over the documents
serves both: its tasks add up the two gradients, the executors add those of the tasks, and the driver receives one vector.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.scan import blocks, fold_case, span_hashes, utf8

TRAIN_ROWS = 20_000  # labelled documents used, at most
SURE = 0.98
WORDS, NAMES, MEASURES = 1 << 17, 1 << 10, 8  # positions for words, for languages and sources, and for measures of the page
WIDTH = WORDS + NAMES + MEASURES
VIEWS = (slice(0, WORDS), slice(WORDS, WIDTH))  # what each view sees
PENALTIES = (0.01, 0.001)
CHUNK = 1 << 12  # positions of a sum that are sent together
ROWS = 1 << 10  # documents that a task unfolds at a time: every word takes some hundred bytes then
SYMBOL = 8  # characters of a run of digits and marks that count


def page_measures(data: np.ndarray, bounds: np.ndarray, tokens: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Length and layout of every text of a block: logarithms of characters and of characters a line, and shares."""

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    capitals, digits = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letters = capitals | ((data >= 97) & (data <= 122)) | (data >= 0xC0)
    marks = (data > 32) & (data < 127) & ~letters & ~digits
    chars = count((data & 0xC0) != 0x80)
    shares = [count(flags) / np.maximum(chars, 1) for flags in (letters, capitals, digits, marks, data == ord("|"))]
    return np.stack([np.log1p(chars), np.log1p(chars / (1 + count(data == 10))), *shares, (tokens - distinct) / (1 + tokens)], 1)


def features(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What both views see of a block of texts: the positions of its words, where each text's words end, and the page facts.

    A word is a run of letters, or the start of a run of digits and marks. Facts are the measures, then the positions of
    language and source.
    """
    text = fold_case(data)
    kind = np.where(text <= 32, 0, np.where(((text >= 97) & (text <= 122)) | (text >= 128), 1, 2))
    change = np.append(True, kind[1:] != kind[:-1])[: len(kind)]
    change[bounds[:-1][bounds[:-1] < len(kind)]] = True
    edges = np.append(np.flatnonzero(change), len(kind))
    starts, ends = edges[:-1], edges[1:]
    seen = kind[starts] > 0
    starts, ends = starts[seen], ends[seen]
    ends = np.where(kind[starts] == 2, np.minimum(ends, starts + SYMBOL), ends)
    owner = np.searchsorted(bounds, starts, "right") - 1
    slots = (span_hashes(text, starts, ends) % np.uint64(WORDS)).astype(np.int64)
    found = np.unique(owner * WORDS + slots)
    distinct = np.bincount(found // WORDS, minlength=batch.num_rows)
    names = []
    for k, column in enumerate(("lang", "source")):
        letters, at = utf8(batch.column(column))
        names.append(WORDS + ((span_hashes(letters, at[:-1], at[1:]) >> np.uint64(7 * k)) % np.uint64(NAMES)).astype(int))
    measures = page_measures(data, bounds, np.bincount(owner, minlength=batch.num_rows), distinct)
    return found % WORDS, np.cumsum(distinct), np.column_stack([measures, *names])


def featured(docs: DataFrame) -> DataFrame:
    """Replace the texts of `docs` (doc_id, good, text, lang, source) by what the views see: words and facts, as bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in blocks(batches):
            words, ends, facts = features(batch, data, bounds)
            parts = [part.astype(np.int32).tobytes() for part in np.split(words, ends[:-1])]
            columns = [pa.array(parts, pa.binary()), pa.array([row.tobytes() for row in facts], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), *columns], ["doc_id", "good", "words", "facts"])

    return docs.mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, good double, words binary, facts binary")


class Seen(NamedTuple):
    """Sparse rows of both views: row, position and value of every entry."""

    rows: int
    row: np.ndarray
    at: np.ndarray
    value: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Log-odds by view and row; the last two weights are added to every row."""
        products, second = self.value * weights[self.at], self.at >= WORDS
        return np.stack([np.bincount(self.row[part], products[part], self.rows) for part in (~second, second)]) + weights[WIDTH:, None]


def entries(words: np.ndarray, ends: np.ndarray, facts: np.ndarray) -> Seen:
    n = len(ends)
    row = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    measures = np.tile(np.arange(WORDS + NAMES, WIDTH), n)
    at = np.concatenate([words, measures, facts[:, MEASURES:].astype(int).ravel()])
    value = np.concatenate([np.ones(len(words)), facts[:, :MEASURES].ravel(), np.ones(2 * n)])
    return Seen(n, np.concatenate([row, np.repeat(np.arange(n), MEASURES), np.repeat(np.arange(n), 2)]), at, value)


def stored(batch: pa.RecordBatch) -> Seen:
    """Read back the rows that `featured` has written."""
    (words, at), (facts, _) = (utf8(batch.column(c)) for c in ("words", "facts"))
    return entries(words.view(np.int32), at[1:] // 4, facts.view(np.float64).reshape(batch.num_rows, -1))


def add_up(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of the vectors that `measure` gives for all batches, of at most ROWS rows each, added up on the executors."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch.slice(k, ROWS)) for batch in batches for k in range(0, batch.num_rows, ROWS))
        if np.ndim(total):
            cuts = np.append(np.arange(0, len(total), CHUNK), len(total)).astype(np.int32)
            sums = pa.ListArray.from_arrays(cuts, pa.array(total))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), sums], ["chunk", "sums"])

    parts = rows.mapInArrow(part, "chunk int, sums array<double>").groupBy("chunk")
    found = parts.agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toArrow().sort_by("chunk")
    return found["sums"].combine_chunks().flatten().to_numpy()


def gathered(rows: DataFrame) -> DataFrame:
    """Read small partitions together, since every task of a pass sends a vector as long as the model."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(cores, n >> 12), n >> 16))


def descend(start: np.ndarray, steps: int) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Minimise a smooth function by limited-memory BFGS.

    Yields the points at which it wants the value and the gradient, and returns the best point.
    """
    x, past = start, []
    value, slope = yield x
    for _ in range(steps):
        way, used = slope.copy(), []
        for moved, turned in reversed(past):
            used.append(moved @ way / (moved @ turned))
            way -= used[-1] * turned
        if past:
            moved, turned = past[-1]
            way *= moved @ turned / (turned @ turned)
        for (moved, turned), share in zip(past, reversed(used)):
            way += moved * (share - turned @ way / (moved @ turned))
        step = 1.0 if past else 1 / max(1.0, float(np.linalg.norm(slope)))
        while True:
            after, slope_after = yield x - step * way
            if after <= value - 1e-4 * step * (slope @ way):
                break
            step /= 2
            if step < 1e-4:
                return x
        past = [*past[-9:], (-step * way, slope_after - slope)]
        x, gain, value, slope = x - step * way, value - after, after, slope_after
        if gain < 1e-5 * abs(value) or past[-1][0] @ past[-1][1] <= 0:
            break
    return x


def lesson_sums(weights: np.ndarray, teachers: np.ndarray | None) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Gradients of both views at `weights`, then for each its number of rows and its loss.

    A row without a label has the one that the other view's teacher is sure of, or does not take part.
    """
    limit = np.log(SURE / (1 - SURE))

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        seen = stored(batch)
        good = np.tile(batch.column("good").to_numpy(zero_copy_only=False).astype(float), (2, 1))
        if teachers is not None:
            taught = seen.margins(teachers)[::-1]
            good = np.where(np.isnan(good) & (np.abs(taught) >= limit), taught > 0, good)
        known, margin = ~np.isnan(good), seen.margins(weights)
        good = np.where(known, good, 0)
        loss = np.where(known, np.logaddexp(0, margin) - good * margin, 0)
        residual = np.where(known, np.exp(-np.logaddexp(0, -margin)) - good, 0)
        gradient = np.bincount(seen.at, residual[(seen.at >= WORDS).astype(int), seen.row] * seen.value, WIDTH)
        return np.concatenate([gradient, residual.sum(1), known.sum(1), loss.sum(1)])

    return measure


def moments(batch: pa.RecordBatch) -> np.ndarray:
    """At every position the sums of values, of squares, and of values in good and in bad rows; then all rows, good and bad ones."""
    seen = stored(batch)
    good = batch.column("good").to_numpy(zero_copy_only=False).astype(float)
    shares = [np.ones(seen.rows), good == 1, good == 0]
    sums = [seen.value, seen.value**2, *(seen.value * share[seen.row] for share in shares[1:])]
    return np.concatenate([*(np.bincount(seen.at, x, WIDTH) for x in sums), [share.sum() for share in shares]])


def scales(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and scale of every position, from the sums of `moments`.

    Facts are scaled to a variance of one. A word is scaled by the logarithm of how much more often it is in bad than in good
    rows or the reverse, so that the few words that tell most are penalised least.
    """
    n, good, bad = sums[-3:]
    total, squares, in_good, in_bad = sums[:-3].reshape(4, WIDTH)
    centre = total / n
    spread = np.sqrt(np.maximum(squares / n - centre**2, 0))
    scale = np.divide(1, spread, out=np.zeros(WIDTH), where=spread > 1e-6)
    known = good + bad
    ratio = np.log((in_bad + bad / known) / bad) - np.log((in_good + good / known) / good)
    scale[VIEWS[0]] = np.abs(ratio[VIEWS[0]])
    return centre, scale


def fit_views(rows: DataFrame, start: np.ndarray, teachers: np.ndarray | None, centre: np.ndarray, scale: np.ndarray, steps: int) -> np.ndarray:
    """Fit both views, penalised on scaled features: the weights of all positions and one constant for each view."""
    searches, points, found = [], [], [None, None]
    for k, view in enumerate(VIEWS):
        level = start[WIDTH + k] + centre[view] @ start[view]
        standard = np.divide(start[view], scale[view], out=np.zeros(view.stop - view.start), where=scale[view] > 0)
        searches.append(descend(np.append(standard, level), steps))
        points.append(next(searches[k]))

    def plain(k: int, point: np.ndarray) -> tuple[np.ndarray, float]:
        weights = point[:-1] * scale[VIEWS[k]]
        return weights, point[-1] - centre[VIEWS[k]] @ weights

    while any(x is None for x in found):
        parts = [plain(k, point) for k, point in enumerate(points)]
        sums = add_up(rows, lesson_sums(np.concatenate([*(p[0] for p in parts), [p[1] for p in parts]]), teachers))
        for k, view in enumerate(VIEWS):
            if found[k] is None:
                level, n, loss = sums[WIDTH + k :: 2]
                slope = scale[view] * (sums[view] - centre[view] * level) / n + PENALTIES[k] * points[k][:-1]
                value = loss / n + PENALTIES[k] / 2 * points[k][:-1] @ points[k][:-1]
                try:
                    points[k] = searches[k].send((value, np.append(slope, level / n)))
                except StopIteration as end:
                    found[k] = points[k] = end.value
    parts = [plain(k, point) for k, point in enumerate(found)]
    return np.concatenate([*(p[0] for p in parts), [p[1] for p in parts]])


def co_train(labelled: DataFrame, pool: DataFrame, rounds: int = 2) -> np.ndarray:
    """Fit both views on `labelled` (good, words, facts), exchanging sure labels of `pool` documents over the rounds."""
    labelled, pool = (rows.select("good", "words", "facts") for rows in (labelled, pool))
    labelled, rows = gathered(labelled), gathered(labelled.unionByName(pool))
    centre, scale = scales(add_up(rows, moments))
    weights = fit_views(labelled, np.zeros(WIDTH + 2), None, centre, scale, 40)
    for _ in range(rounds):
        weights = fit_views(rows, weights, weights, centre, scale, 12)
    return weights


def calibrate(margins: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of both views' log-odds, and a constant, that fit the labels `good` best."""
    seen = np.vstack([margins, np.ones(len(good))])
    search = descend(np.array([0.5, 0.5, 0.0]), 100)
    point = next(search)
    while True:
        total = point @ seen
        slope = seen @ (np.exp(-np.logaddexp(0, -total)) - good) / len(good) + 0.001 * point * [1, 1, 0]
        try:
            point = search.send((float((np.logaddexp(0, total) - good * total).mean() + 0.0005 * point[:2] @ point[:2]), slope))
        except StopIteration as end:
            return end.value


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit both views, and the weights that calibrate them together; None without labels of both kinds."""
    order = F.xxhash64(F.lit(11), "doc_id")
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")
    known = labels.select("doc_id", good.alias("good")).where("good is not null and doc_id is not null")
    known = known.groupBy("doc_id").agg(F.min("good").alias("good"))
    # The labels used have a fixed bound, so they can be sent to every task. All other documents are unlabelled.
    chosen = known.orderBy(order, "doc_id").limit(TRAIN_ROWS).checkpoint()
    texts = docs.select("doc_id", *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")))
    sample = featured(texts.join(F.broadcast(chosen), "doc_id", "left")).checkpoint()
    held_out = F.pmod(F.xxhash64(F.lit(12), "doc_id"), F.lit(5)) == 0
    train, check = (sample.where(F.col("good").isNotNull() & side) for side in (~held_out, held_out))
    if any(part.select("good").distinct().count() < 2 for part in (train, check)):
        return None
    views = co_train(train, sample.where("good is null"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, stored(batch).margins(views)), batch.column("good")], ["words", "facts", "good"])

    scored = check.select("good", "words", "facts").mapInArrow(score, "words double, facts double, good double").toArrow()
    return views, calibrate(np.stack([scored["words"], scored["facts"]]), scored["good"].to_numpy())


def score_documents(docs: DataFrame, labels: DataFrame, *carried: str) -> DataFrame:
    """Score every row of `docs`: row (its `carried` columns), words_score, facts_score, quality."""
    models = learn_quality(docs, labels)
    scores = ("words_score", "facts_score", "quality")
    if models is None:
        return docs.select(F.struct(*carried).alias("row"), *(F.lit(None).cast("double").alias(c) for c in scores))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    # Only what the views see is sent to Python, and only scores come back: whole rows would take several times the memory.
    @F.arrow_udf(", ".join(f"{c} double" for c in scores))
    def score(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        views, final = shared.value
        for text, lang, source in columns:
            batch = pa.RecordBatch.from_arrays([text, lang, source], ["text", "lang", "source"])
            found = [np.zeros((3, 0))]
            for part, data, bounds in blocks([batch]):
                margins = entries(*features(part, data, bounds)).margins(views)
                found.append(np.vstack([margins, np.exp(-np.logaddexp(0, -(final[:2] @ margins + final[2])))]))
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], list(scores))

    seen = (F.col(c).cast("string") for c in ("text", "lang", "source"))
    return docs.select(F.struct(*carried).alias("row"), score(*seen).alias("scores")).select("row", "scores.*")


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every document of `docs` (doc_id, text, lang, source; other columns are ignored).

    `labels` has doc_id, quality and toxic (0 or 1); a label with a null is not used, and of several for one document the
    worst counts. At most TRAIN_ROWS labels are used. A document is good if its quality is 1 and it is not toxic. Returns one
    row per input row: doc_id, words_score and facts_score (log-odds by view), quality (calibrated probability of being good)
    and kept (quality at least `threshold`). Null and empty texts are scored on the facts alone. Repeated rows are each learnt
    from and scored alike. Without labels of both kinds nothing can be learnt: scores are null and everything is kept.
    """
    scored = score_documents(docs, labels, "doc_id")
    kept = F.coalesce(F.col("quality") >= threshold, F.lit(True))
    return scored.select("row.doc_id", "words_score", "facts_score", "quality", kept.alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the rows of `docs`, with all their columns, that `classify_quality` keeps."""
    return score_documents(docs, labels, "*").where(F.coalesce(F.col("quality") >= threshold, F.lit(True))).select("row.*")
