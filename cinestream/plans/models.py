"""Learned models of members and films: top-10 recommendations and rating prediction.

Both train on current ratings (1 to 5) dated before a cut-off and are evaluated on the current
ratings dated on or after it.

* Recommendations use item-to-item neighbours: films rated by the same members, scored by the
  cosine of their co-rating counts times the square root of the neighbour's relative
  popularity, keeping each film's strongest neighbours.  The neighbour table is the model; it
  is written once and every refresh of the recommendations only joins members' films with it.
* Predictions start from a regularized baseline of global mean, film bias and member bias.
  They add a taste correction: an implicit-feedback ALS model of which films each member
  chooses to rate.  Its preference score, standardized within each member's own films, is
  mapped to a rating shift by isotonic regression fitted on out-of-fold scores.  They then add half of the member's remaining residual on
  similar films (cosine of co-rating counts).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.operators.dedup import top_k_per_group
from cinestream.operators.similarity import co_rating_stats, cuts, positions
from cinestream.plans.ratings import current_ratings
from cinestream.sources.tables import read_table

CUTOFF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
NEIGHBOURS = 200
MIN_TRAINING = 5
MEMBERS_PER_TASK = 500
FILM_BLOCKS, MEMBERS_PER_PART = 31, 500_000


def split_current(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Current ratings before the cut-off (training) and on or after it (test)."""
    cur = current_ratings(spark, data_dir).select("user_id", "film_id", "rating", "rated_at")
    when = F.lit(cutoff).cast("timestamp")
    return cur.filter(F.col("rated_at") < when), cur.filter(F.col("rated_at") >= when)


def co_rating_counts(train: DataFrame) -> DataFrame:
    """``(a, b, c)``: how many members rated both films, in both orders."""
    sums = co_rating_stats(train, value=None)
    sums = storage.materialize(sums.select("a", "b", F.col("common_raters").alias("c")), "co_rating_counts")
    return sums.unionByName(sums.select(F.col("b").alias("a"), F.col("a").alias("b"), "c"))


# ---------------------------------------------------------------- recommendations


def item_neighbours(train: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Model table ``(film_id, neighbour_id, weight)``: each film's ``k`` closest films by the
    cosine of co-rating counts over members who rated both, times the square root of the
    neighbour's rating count relative to the most rated film."""
    counts = train.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    top_count = counts.agg(F.max("n").alias("_max"))
    co = co_rating_counts(train)
    scored = (
        co.join(counts.select(F.col("film_id").alias("a"), F.col("n").alias("na")), "a")
        .join(counts.select(F.col("film_id").alias("b"), F.col("n").alias("nb")), "b")
        .crossJoin(F.broadcast(top_count))
        .select(
            "a",
            "b",
            "c",
            (F.col("c") / F.sqrt(F.col("na") * F.col("nb"))).alias("cosine"),
            F.sqrt(F.col("nb") / F.col("_max")).alias("prior"),
        )
    )
    order = [F.col("cosine").desc(), F.col("c").desc(), F.col("b").asc()]
    top = top_k_per_group(scored, ["a"], order, k).withColumn("weight", F.col("cosine") * F.col("prior"))
    return top.select(F.col("a").alias("film_id"), F.col("b").alias("neighbour_id"), "weight")


def recommend(model: DataFrame, train: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` unseen catalogue films per member with enough training ratings.

    A film's score is the summed neighbour weight from the member's training films; films the
    member already rated and films outside the catalogue are excluded.  A member with fewer
    than ``n`` such films also gets the most-rated unseen ones, with score 0.
    """
    seen = train.select("user_id", "film_id")
    active = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= MIN_TRAINING
    )
    # Members meet the model in tasks of a bounded number of them, where their scores are summed
    # without another shuffle.  A member's own films come along as marks and are left out after.
    lists = (
        model.join(catalogue.select(F.col("film_id").alias("neighbour_id")), "neighbour_id", "left_semi")
        .groupBy("film_id")
        .agg(F.collect_list(F.struct(F.col("neighbour_id").alias("id"), "weight")).alias("near"))
    )
    own = F.array(F.struct(F.col("film_id").alias("id"), F.lit(None).cast("double").alias("weight")))
    tasks = active.count() // MEMBERS_PER_TASK + 1
    scores = (
        seen.join(active.select("user_id"), "user_id", "left_semi")
        .repartition(tasks, "user_id")
        .join(F.broadcast(lists), "film_id", "left")
        .select("user_id", F.explode(F.concat(own, F.coalesce("near", F.array()))).alias("x"))
        .groupBy("user_id", F.col("x.id").alias("film_id"))
        .agg(F.sum("x.weight").alias("score"), F.max(F.col("x.weight").isNull()).alias("_seen"))
        .filter(~F.col("_seen"))
    )
    order = [F.col("score").desc(), F.col("film_id").asc()]
    top = top_k_per_group(scores, ["user_id"], order, n).select("user_id", "rank", "film_id", "score")
    return _completed(storage.materialize(top, "recommendations"), active, seen, catalogue, n)


def _completed(top: DataFrame, active: DataFrame, seen: DataFrame, catalogue: DataFrame, n: int) -> DataFrame:
    """``top`` with every list of an ``active`` member filled up to ``n`` by popular films."""
    lengths = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("_have"))
    # Of this many popular films, at least as many as are missing are neither seen nor listed.
    short = (
        active.join(lengths, "user_id", "left")
        .withColumn("_have", F.coalesce("_have", F.lit(0)))
        .filter(F.col("_have") < n)
        .select("user_id", "_have", (F.col("_n") + n).alias("_look"))
    )
    longest = short.agg(F.max("_look")).first()[0]
    if longest is None:
        return top
    votes = seen.groupBy("film_id").agg(F.count(F.lit(1)).alias("_votes"))
    by_votes = [F.coalesce("_votes", F.lit(0)).desc(), F.col("film_id").asc()]
    popular = (
        catalogue.select("film_id")
        .join(votes, "film_id", "left")
        .orderBy(*by_votes)
        .limit(longest)
        .select("film_id", F.row_number().over(Window.orderBy(*by_votes)).cast("long").alias("_place"))
    )
    more = (
        short.withColumn("_place", F.explode(F.sequence(F.lit(1).cast("long"), "_look")))
        .join(popular, "_place")
        .join(seen, ["user_id", "film_id"], "left_anti")
        .join(top, ["user_id", "film_id"], "left_anti")
    )
    filled = top_k_per_group(more, ["user_id"], [F.col("_place").asc()], n).withColumn("rank", F.col("_have") + F.col("rank"))
    return top.unionByName(
        filled.filter(F.col("rank") <= n).select(
            "user_id", F.col("rank").cast("int").alias("rank"), "film_id", F.lit(0.0).alias("score")
        )
    )


def train_recommender(train: DataFrame, path: str) -> None:
    """Learn the neighbour table from ``train`` and keep it at ``path``, in place of an earlier one."""
    neighbours = item_neighbours(train)
    storage.replace(train.sparkSession, path, neighbours.write.parquet)


def refresh_recommendations(path: str, ratings: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """Recommendations for the given current ratings from the model kept at ``path``."""
    return recommend(ratings.sparkSession.read.parquet(path), ratings, catalogue, n)


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen catalogue films per active member from the item-neighbour model."""
    train = storage.materialize(split_current(spark, data_dir)[0], "training_ratings")
    path = storage.run_dir(spark, "recommender")
    train_recommender(train, path)
    return refresh_recommendations(path, train, read_table(spark, data_dir, "films"))


# ---------------------------------------------------------------- rating prediction


def baseline_biases(train: DataFrame, film_reg: float = 20.0, user_reg: float = 5.0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Global mean, film biases and member biases; each bias is a sum of residuals divided by
    its count plus a regularization constant, so thinly supported biases shrink to zero."""
    mu = train.agg(F.avg("rating").alias("mu"))
    film = (
        train.crossJoin(F.broadcast(mu))
        .groupBy("film_id")
        .agg((F.sum(F.col("rating") - F.col("mu")) / (F.count(F.lit(1)) + F.lit(film_reg))).alias("bf"))
    )
    user = (
        train.crossJoin(F.broadcast(mu))
        .join(film, "film_id")
        .groupBy("user_id")
        .agg(
            (F.sum(F.col("rating") - F.col("mu") - F.col("bf")) / (F.count(F.lit(1)) + F.lit(user_reg))).alias("bu")
        )
    )
    return mu, film, user


def with_baseline(rows: DataFrame, mu: DataFrame, film: DataFrame, user: DataFrame) -> DataFrame:
    return (
        rows.crossJoin(F.broadcast(mu))
        .join(film, "film_id")
        .join(user, "user_id")
        .withColumn("base", F.col("mu") + F.col("bf") + F.col("bu"))
    )


def _taste_model(rows: DataFrame):
    """Implicit-feedback ALS over which films each member rated."""
    als = ALS(
        rank=10,
        maxIter=10,
        regParam=1.0,
        implicitPrefs=True,
        alpha=40.0,
        userCol="user_id",
        itemCol="film_id",
        ratingCol="_chosen",
        coldStartStrategy="nan",
        seed=1,
    )
    return als.fit(rows.select("user_id", "film_id", F.lit(1.0).alias("_chosen")))


def _preference(model, rows: DataFrame) -> DataFrame:
    p = model.transform(rows)
    score = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    return p.withColumn("pref", score.cast("double")).drop("prediction")


def _preference_stats(prefs: DataFrame) -> DataFrame:
    """Per member: mean and spread of the preference scores of the films they rated."""
    return prefs.groupBy("user_id").agg(F.avg("pref").alias("_pm"), F.stddev("pref").alias("_ps"))


def _standardize(prefs: DataFrame, stats: DataFrame) -> DataFrame:
    """Preference relative to the member's own films: ``z = (pref - mean) / spread``."""
    spread = F.coalesce(F.when(F.col("_ps") > 0, F.col("_ps")), F.lit(1.0))
    z = (F.col("pref") - F.coalesce(F.col("_pm"), F.lit(0.0))) / spread
    return prefs.join(stats, "user_id", "left").withColumn("z", F.coalesce(z, F.lit(0.0))).drop("_pm", "_ps")


def taste_correction(fitted: DataFrame, folds: int = 3):
    """Fit the taste model and the isotonic map from standardized preference to rating shift.

    The map is fitted on out-of-fold preferences, so it sees scores like those of unseen
    pairs.  Returns the full-data taste model, its per-member preference statistics and the
    isotonic model (output column ``adj``).
    """
    fold = F.pmod(F.xxhash64("user_id", "film_id"), F.lit(folds))
    tagged = fitted.withColumn("_fold", fold)
    out_of_fold = None
    for k in range(folds):
        part = _preference(_taste_model(tagged.filter(F.col("_fold") != k)), tagged.filter(F.col("_fold") == k))
        out_of_fold = part if out_of_fold is None else out_of_fold.unionByName(part)
    out_of_fold = storage.materialize(out_of_fold.select("user_id", "film_id", "resid", "pref"), "out_of_fold")
    standardized = _standardize(out_of_fold, _preference_stats(out_of_fold))
    # The fit gathers its input, so equal scores (to two digits) arrive as one weighted row.
    binned = standardized.groupBy(F.round("z", 2).alias("z")).agg(
        F.avg("resid").alias("resid"), F.count(F.lit(1)).cast("double").alias("_rows")
    )
    iso = IsotonicRegression(featuresCol="z", labelCol="resid", weightCol="_rows", predictionCol="adj").fit(binned)
    taste = _taste_model(fitted)
    stats = storage.materialize(_preference_stats(_preference(taste, fitted)), "preference_stats")
    return taste, stats, iso


def film_cosines(train: DataFrame) -> DataFrame:
    """``(a, b, w)``: cosine of co-rating counts for every pair of films rated by a common member."""
    counts = train.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        co_rating_counts(train)
        .join(counts.select(F.col("film_id").alias("a"), F.col("n").alias("na")), "a")
        .join(counts.select(F.col("film_id").alias("b"), F.col("n").alias("nb")), "b")
        .select("a", "b", (F.col("c") / F.sqrt(F.col("na") * F.col("nb"))).alias("w"))
    )


def neighbour_residual(targets: DataFrame, residuals: DataFrame, cosines: DataFrame) -> DataFrame:
    """Per target (member, film): the member's residuals on other films, weighted by their
    cosine with the target film and shrunk by one unit of weight.

    A member's residuals travel as one list to each block of films with a target of that member,
    and meet the cosines of the block there, so no row is made per target and rated film.
    """
    def block(film: str) -> Column:
        return F.pmod(F.col(film).cast("long"), F.lit(FILM_BLOCKS)).alias("block")

    asked = targets.groupBy("user_id", block("film_id")).agg(
        F.collect_list(F.col("film_id").cast("long")).alias("asked")
    )
    rated = residuals.groupBy("user_id").agg(F.collect_list(F.struct(F.col("film_id").cast("long").alias("film"), "r")).alias("_x"))
    parts = targets.agg(F.count_distinct("user_id")).first()[0] // MEMBERS_PER_PART + 1
    lists = asked.join(rated, "user_id").select(
        "block",
        F.pmod(F.xxhash64("user_id"), F.lit(parts)).alias("part"),
        F.col("user_id").cast("long").alias("user_id"),
        "asked",
        F.col("_x.film").alias("films"),
        F.col("_x.r").alias("residuals"),
    )
    near = cosines.groupBy("b").agg(F.collect_list(F.struct(F.col("a").cast("long").alias("a"), "w")).alias("_x")).select(
        block("b"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        F.col("b").cast("long").alias("b"),
        F.col("_x.a").alias("films"),
        F.col("_x.w").alias("weights"),
    )
    sides = [side.groupBy("block", "part") for side in (lists, near)]
    return sides[0].cogroup(sides[1]).applyInArrow(_weighted_residuals, "user_id long, film_id long, knn double")


def _weighted_residuals(lists: pa.Table, near: pa.Table) -> pa.Table:
    """The weighted residuals of one block of films for one part of the members."""
    found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
    if len(lists) and len(near):
        lengths = pc.list_value_length(lists["films"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        ids, film = np.unique(pc.list_flatten(lists["films"]).to_numpy(), return_inverse=True)
        residuals, users = pc.list_flatten(lists["residuals"]).to_numpy(), lists["user_id"].to_numpy()
        asked = pc.list_flatten(lists["asked"]).to_numpy()
        row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists["asked"]).to_numpy())
        order = np.argsort(asked, kind="stable")
        asked, row = asked[order], row[order]
        place = {b: i for i, b in enumerate(near["b"].to_pylist())}
        for part in np.split(np.arange(len(row)), cuts(asked, lengths[row])):
            target, at = int(asked[part[0]]), row[part]
            if target not in place:
                continue
            others, weights = (near[c][place[target]].values.to_numpy() for c in ("films", "weights"))
            weight = np.zeros(len(ids))
            known = np.isin(others, ids)
            weight[np.searchsorted(ids, others[known])] = weights[known]
            places, of = positions(starts[at], lengths[at]), np.repeat(np.arange(len(at)), lengths[at])
            w = weight[film[places]]
            total = np.bincount(of, w, len(at))
            knn = np.bincount(of, w * residuals[places], len(at)) / (total + 1.0)
            found.append((users[at[total > 0]], np.full((total > 0).sum(), target), knn[total > 0]))
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["user_id", "film_id", "knn"])


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for test pairs whose member and film both appear in training."""
    train, test = split_current(spark, data_dir)
    train = storage.materialize(train, "training_ratings")
    mu, film, user = baseline_biases(train)
    fitted = with_baseline(train, mu, film, user).withColumn("resid", F.col("rating") - F.col("base"))
    fitted = storage.materialize(fitted.select("user_id", "film_id", "rating", "base", "resid"), "fitted_ratings")
    taste, stats, iso = taste_correction(fitted)

    def adjusted(rows: DataFrame) -> DataFrame:
        return iso.transform(_standardize(_preference(taste, rows), stats))

    second = adjusted(fitted).select("user_id", "film_id", (F.col("resid") - F.col("adj")).alias("r"))
    scored = storage.materialize(adjusted(with_baseline(test, mu, film, user)), "scored_ratings")
    knn = neighbour_residual(scored, second, film_cosines(train))
    predicted = F.col("base") + F.col("adj") + F.lit(0.5) * F.coalesce(F.col("knn"), F.lit(0.0))
    return scored.join(knn, ["user_id", "film_id"], "left").select(
        "user_id",
        "film_id",
        "rating",
        F.least(F.lit(5.0), F.greatest(F.lit(1.0), predicted)).alias("predicted"),
    )
