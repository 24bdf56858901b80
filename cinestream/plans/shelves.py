"""Films that the same members like, for bundles and themed shelves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.plans.ratings import latest_ratings

LIKED = 4
MIN_MEMBERS, MIN_SHARE = 5, 0.01


def frequent_sets(baskets: DataFrame, needed: float) -> DataFrame:
    """(items, n): every set of films that at least ``needed`` of ``baskets`` hold, with their number.

    ``baskets`` has a member's user_id and an array of different ``items`` per row.  Sets grow by one film a round, the
    rarest film first.  A round starts from each set found, with the ``later`` films that can still
    join it in some baskets, counts the pairs of these films, and keeps only films of frequent pairs.
    Baskets that agree in a set and its later films go on as one row.
    """
    films = baskets.select(F.explode("items").alias("film")).groupBy("film").agg(F.count("*").alias("n"))
    films = storage.materialize(films.filter(F.col("n") >= needed), "liked_often")
    found = [films.select(F.array("film").alias("items"), "n")]
    each = baskets.select("user_id", F.explode("items").alias("film"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "film")))["film"]
    open_sets = storage.materialize(
        each.join(films, "film")
        .groupBy("user_id")
        .agg(ordered.alias("later"))
        .filter(F.size("later") > 1)
        .select(F.array().cast("array<bigint>").alias("items"), "later", F.lit(1).cast("long").alias("n")),
        "open_sets",
    )
    while True:
        grown = open_sets.select("items", "n", "later", F.posexplode("later").alias("place", "film")).select(
            F.concat("items", F.array("film")).alias("items"), F.expr("slice(later, place + 2, size(later))").alias("later"), "n"
        )
        counts = grown.select("items", "n", F.explode("later").alias("film")).groupBy("items", "film").agg(F.sum("n").alias("n"))
        frequent = storage.materialize(counts.filter(F.col("n") >= needed), "film_sets")
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(frequent.select(F.concat("items", F.array("film")).alias("items"), "n"))
        joining = frequent.groupBy("items").agg(F.collect_set("film").alias("joining")).filter(F.size("joining") > 1)
        open_sets = storage.materialize(
            grown.join(joining, "items")
            .select("items", F.array_intersect("later", "joining").alias("later"), "n")
            .filter(F.size("later") > 1)
            .groupBy("items", "later")
            .agg(F.sum("n").alias("n")),
            "open_sets",
        )


def association_rules(likes: DataFrame, min_members: int = MIN_MEMBERS, min_share: float = MIN_SHARE) -> DataFrame:
    """(antecedent, consequent, n_members, confidence, lift) of every frequent set of films.

    ``likes`` has user_id and film_id.  A set is frequent if at least ``min_members`` members, and
    at least ``min_share`` of all who like any film, like all of it.  Each film of a set is the
    consequent of one rule, with the others in ascending order as its antecedent.
    """
    baskets = storage.materialize(likes.groupBy("user_id").agg(F.collect_set("film_id").alias("items")), "liked_films")
    everyone = baskets.count()
    # A little lower than asked for, so that rounding drops no set.
    sets = frequent_sets(baskets, max(min_members, min_share * everyone * (1 - 1e-12)))
    sets = sets.select(F.array_sort("items").alias("items"), F.col("n").alias("freq"))
    rules = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("n_members"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("n_members") / F.col("n_antecedent")
    return (
        rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent")), "antecedent")
        .join(alone, "consequent")
        .select("antecedent", "consequent", "n_members", confidence.alias("confidence"), (confidence / (F.col("n_consequent") / everyone)).alias("lift"))
    )


def film_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between films that members currently rate 4 or 5."""
    liked = latest_ratings(spark, data_dir).filter(F.col("rating").between(LIKED, 5))
    return association_rules(liked.select("user_id", "film_id"))
