"""Matrix factorization recommender on Spark ML's alternating least squares.

Ratings are split by hashing the (user, film) pair, so the split does not depend on partitioning. ALS
blocks users and items and shuffles factor blocks each half-iteration; a heavy film is one item row in
those blocks, not a hot key. Held-out pairs whose user or film never appears in training rows get no
factors; they are reported as unscorable instead of turning the error into NaN.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.hashing import hash_fraction, pair_key
from loomwork.operators.ordered import dense_index
from loomwork.session import computed_once

ALS_RANK = 10
ALS_ITERATIONS = 5
ALS_REG = 0.01
ALS_SEED = 12345
SPLIT_SEED = 12345
TRAIN_WEIGHT = 0.8
TOP_K = 10
USER_BLOCK = 2048
FILM_BLOCK = 2048
USERS_AT_ONCE = 256  # their scores with a block of films stay in a core's cache
ROUNDING = 1e-5  # of the product of both lengths: far above the error of a score in 32 bits


@dataclass
class Factors:
    """Factor vectors of a fitted model: ``id`` (bigint) and ``features`` (array<float>) of every viewer and film."""

    userFactors: DataFrame
    itemFactors: DataFrame


@dataclass
class FittedFactors:
    model: Factors
    train: DataFrame
    test: DataFrame


def split_ratings(ratings: DataFrame, seed: int = SPLIT_SEED, train_weight: float = TRAIN_WEIGHT):
    """(train, test) of ``user_id``, ``movie_id``, ``rating`` float by the hash of 'user:movie'."""
    u = hash_fraction(seed, pair_key("user_id", "movie_id"))
    tagged = ratings.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"), u.alias("u"))
    return tagged.where(F.col("u") < train_weight).drop("u"), tagged.where(F.col("u") >= train_weight).drop("u")


def fit_als(train: DataFrame, implicit: bool = False) -> Factors:
    """Fit ALS on ``user_id``, ``movie_id``, ``rating``.

    ALS takes 32-bit ids, so viewers and films are numbered 0, 1, 2, ... for the fit and get their own ids
    back after it.
    """
    users, items = dense_index(train, "user_id", "uid"), dense_index(train, "movie_id", "iid")
    als = ALS(
        rank=ALS_RANK,
        maxIter=ALS_ITERATIONS,
        regParam=ALS_REG,
        seed=ALS_SEED,
        implicitPrefs=implicit,
        alpha=1.0,
        userCol="uid",
        itemCol="iid",
        ratingCol="rating",
        coldStartStrategy="nan",
    )
    model = als.fit(train.join(users, "user_id").join(items, "movie_id").select("uid", "iid", "rating"))

    def own_ids(factors: DataFrame, numbers: DataFrame, own: str, number: str) -> DataFrame:
        named = factors.withColumnRenamed("id", number).join(numbers, number)
        return named.select(F.col(own).cast("bigint").alias("id"), "features")

    return Factors(
        own_ids(model.userFactors, users, "user_id", "uid"), own_ids(model.itemFactors, items, "movie_id", "iid")
    )


def fit_recommender(ratings: DataFrame, implicit: bool = False) -> FittedFactors:
    # Both sides of the split come from one typed and deduplicated set of ratings.
    train, test = split_ratings(computed_once(ratings.select("user_id", "movie_id", "rating")))
    return FittedFactors(fit_als(train, implicit), train, test)


def factor_tables(model: Factors) -> DataFrame:
    """``side`` ('user' or 'item'), ``id``, ``features`` (array<float>) of a fitted model."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def predict_pairs(model: Factors, pairs: DataFrame) -> DataFrame:
    """Add ``prediction``: dot product of the pair's factors, null when either is unknown.

    Implemented as two equi-joins to the factor tables, so Spark picks broadcast or sort-merge joins by
    the tables' measured sizes.
    """
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    items = model.itemFactors.select(F.col("id").alias("movie_id"), F.col("features").alias("vf"))
    joined = pairs.join(users, "user_id", "left").join(items, "movie_id", "left")
    dot = F.aggregate(F.zip_with("uf", "vf", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda acc, v: acc + v)
    return joined.withColumn("prediction", F.when(F.col("uf").isNotNull() & F.col("vf").isNotNull(), dot)).drop(
        "uf", "vf"
    )


def rmse_report(fitted: FittedFactors) -> DataFrame:
    scored = predict_pairs(fitted.model, fitted.test)
    ok = F.col("prediction").isNotNull()
    err = (F.col("prediction").cast("double") - F.col("rating").cast("double"))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(ok).alias("scored_rows"),
        F.count_if(~ok).alias("unscorable_rows"),
        F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
    )
    train_rows = fitted.train.select(F.count(F.lit(1))).scalar()
    return test_stats.select(
        train_rows.alias("train_rows"), "test_rows", "scored_rows", "unscorable_rows", "rmse"
    )


def top_k(model: Factors, k: int = TOP_K, seen: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` best films by predicted score, rank 1 to k; equal scores go to the smaller id.

    Films that ``seen`` lists for a user (``user_id``, ``movie_id``) are left out. A score is at most the product of both
    vectors' lengths. So all users are scored against the films with the longest vectors first, and then only against blocks
    whose longest vector can still reach their k-th best score. Each pair of blocks returns a user's k best films, and a last
    ranking merges them.
    """
    # Spark ML's own factors have 32-bit ids.
    films = film_blocks(model.itemFactors.withColumn("id", F.col("id").cast("bigint")))
    users = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features", _length().alias("length"))
    if seen is not None:
        lists = seen.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("movie_id").alias("seen"))
        users = users.join(lists, "id", "left")
    else:
        users = users.withColumn("seen", F.lit(None).cast("array<bigint>"))
    users = computed_once(users.withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>"))))
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, users.count() // USER_BLOCK)))
    unbounded = users.withColumn("least", F.lit(float("-inf")).cast("float"))
    first = computed_once(score_blocks(_user_blocks(unbounded, block).crossJoin(films.where(F.col("block") == 0)), k))
    scored = first.unionByName(score_blocks(open_blocks(users, films, first, k), k))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "score")


def _length() -> Column:
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.sqrt(squares)


def film_blocks(factors: DataFrame) -> DataFrame:
    """Films in blocks by falling length of their vectors: ``block`` from 0, ``longest`` and ``films``."""
    row = F.struct("id", "features").alias("film")
    number = max(1, factors.count() // FILM_BLOCK)
    ranged = factors.select(row, _length().alias("length")).repartitionByRange(number, F.desc("length"), "film.id")
    blocks = ranged.groupBy(F.spark_partition_id().alias("part")).agg(F.max("length").alias("longest"), F.collect_list("film").alias("films"))
    # Ranges may be empty, so blocks are numbered anew. There is one row per block.
    order = Window.orderBy("part")
    return computed_once(blocks.select((F.row_number().over(order) - 1).alias("block"), "longest", "films"))


def _user_blocks(users: DataFrame, block: Column, *kept: Column) -> DataFrame:
    rows = F.collect_list(F.struct("id", "features", "seen", "least")).alias("users")
    return users.groupBy(block.alias("user_block")).agg(rows, *kept).drop("user_block")


def open_blocks(users: DataFrame, films: DataFrame, first: DataFrame, k: int) -> DataFrame:
    """Blocks of users with the blocks of films, after the first, that may hold one of their ``k`` best."""
    reached = first.groupBy(F.col("user_id").alias("id")).agg(F.min("score").alias("least"), F.count("*").alias("found"))
    # Films with shorter vectors than this cannot reach a user's k-th best score; a margin covers rounding.
    enough = (F.col("found") == k) & (F.col("length") > 0)
    needed = F.when(enough, F.col("least") / F.col("length") - 1e-4 * F.abs(F.col("least") / F.col("length"))).otherwise(-1.0)
    ranged = users.join(reached, "id", "left").withColumn("needed", F.coalesce(needed, F.lit(-1.0)))
    ranged = ranged.withColumn("least", F.when(F.col("found") == k, F.col("least")).otherwise(float("-inf")).cast("float"))
    # Viewers who rated the same few films alike need the same; their ids keep them from filling one block.
    ranged = ranged.repartitionByRange(max(1, users.count() // USER_BLOCK), "needed", "id")
    blocks = _user_blocks(ranged, F.spark_partition_id(), F.min("needed").alias("needed"))
    return blocks.join(films.where(F.col("block") > 0), F.col("longest") >= F.col("needed"))


def best_films(u: np.ndarray, v: np.ndarray, ids: np.ndarray, left_out: tuple[np.ndarray, np.ndarray], least: np.ndarray, k: int):
    """Places in ``u`` and ``v`` of each user's ``k`` best films that score ``least`` or more, and their scores.

    One matrix product finds the films that can be among them. Only these are scored term by term in a fixed order, so that
    equal films score the same wherever they stand.
    """
    rough = u @ v.T
    rough[left_out] = -np.inf
    margin = ROUNDING * np.sqrt((u * u).sum(1) * (v * v).sum(1).max())
    bound = least - margin
    many = np.flatnonzero((rough >= bound[:, None]).sum(1) > 4 * k) if len(v) > k else np.zeros(0, int)
    if len(many):
        place = len(v) - k
        bound[many] = np.maximum(bound[many], np.partition(rough[many], place, axis=1)[:, place] - 2 * margin[many])
    at, film = np.nonzero((rough >= bound[:, None]) & (rough > -np.inf))
    scores = np.zeros(len(at), np.float32)
    for d in range(u.shape[1]):
        scores += u[at, d] * v[film, d]
    order = np.lexsort((ids[film], -scores, at))
    at, film, scores = at[order], film[order], scores[order]
    top = (np.arange(len(at)) - np.searchsorted(at, at) < k) & (scores >= least[at])
    return at[top], film[top], scores[top]


def score_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """Score ``users`` against ``films`` of the same row and keep each user's ``k`` best: ``user_id``, ``movie_id``, ``score``.

    Films below a user's ``least`` score are left out, and so are films below the k-th best of the row before if it had the
    same users.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reached = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for batch in batches:
            for row in range(batch.num_rows):
                user_ids, u, seen, least = batch.column("users").slice(row, 1).flatten().flatten()
                item_ids, v = batch.column("films").slice(row, 1).flatten().flatten()
                user_ids, item_ids, least = user_ids.to_numpy(), item_ids.to_numpy(), least.to_numpy()
                u, v = (x.flatten().to_numpy().reshape(len(x), -1) for x in (u, v))
                reached = np.maximum(reached, least) if np.array_equal(last, user_ids) else least.copy()
                last = user_ids.copy()
                user, film = np.repeat(np.arange(len(u)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
                by_id = np.argsort(item_ids)
                place = by_id[np.searchsorted(item_ids, film, sorter=by_id).clip(max=len(v) - 1)]
                here = item_ids[place] == film
                user, place = user[here], place[here]
                for start in range(0, len(u), USERS_AT_ONCE):
                    part = slice(start, start + USERS_AT_ONCE)
                    mine = slice(*np.searchsorted(user, [part.start, part.stop]))
                    at, film, scores = best_films(u[part], v, item_ids, (user[mine] - start, place[mine]), reached[part], k)
                    last_of_k = np.arange(len(at)) - np.searchsorted(at, at) == k - 1
                    reached[at[last_of_k] + start] = scores[last_of_k]
                    columns = [pa.array(user_ids[at + start]), pa.array(item_ids[film]), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["user_id", "movie_id", "score"])

    return pairs.select("users", "films").mapInArrow(best, "user_id bigint, movie_id bigint, score float")


def recommendation_lists(model: Factors, current: DataFrame, viewers: DataFrame, films: DataFrame, k: int = TOP_K) -> DataFrame:
    """``k`` catalogued films for every viewer (``no``) that they have not rated: the model's best, or the most rated ones.

    ``current`` holds the ratings that the model was fitted on, ``films`` the catalogue (``movie_id``, ``title``). Viewers
    without ratings get the films with most ratings; ``source`` tells 'model' from 'popular'.
    """
    titles = films.groupBy("movie_id").agg(F.min("title").alias("title"))
    registered = viewers.select(F.col("no").alias("id"))
    known = Factors(model.userFactors.join(registered, "id", "left_semi"), model.itemFactors.join(titles, F.col("id") == F.col("movie_id"), "left_semi"))
    own = top_k(known, k, current).withColumn("source", F.lit("model"))
    counts = current.groupBy("movie_id").agg(F.count("*").cast("double").alias("score")).join(titles, "movie_id", "left_semi")
    popular = counts.orderBy(F.desc("score"), "movie_id").limit(k)
    # These are k rows, so a window without partitions and a copy for each newcomer are cheap.
    popular = popular.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "movie_id")).cast("int"))
    newcomers = registered.join(current, F.col("id") == F.col("user_id"), "left_anti").select(F.col("id").alias("user_id"))
    general = newcomers.crossJoin(F.broadcast(popular)).withColumn("source", F.lit("popular"))
    lists = own.withColumn("score", F.col("score").cast("double")).unionByName(general)
    return lists.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "score", "source")
