"""A search index over the post texts: which posts use a term, and how often.

The index is stored in order of its terms, so the files and row groups that cannot hold a wanted
term are left out by their statistics, and a look-up reads a small part of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.functions.keywords import post_tokens
from cinestream.plans.posts import POST_DEDUP_SQL, TOKENS_SQL, post_dedup

#: Rows of a row group's share that a look-up has to read at least.
GROUP_BYTES = 4 << 20


def postings(posts: DataFrame) -> DataFrame:
    """``(term, post_id, n_uses, n_terms)`` for every term of every post in ``posts``.

    Each post has one row in ``posts``.  Its terms are counted within the row, so nothing is
    shuffled; a post without a term gives no row.
    """
    terms = F.array_sort(post_tokens(F.col("text")))
    size = F.size("terms")
    # In sorted terms, each term's uses stand together: they end where the next term starts.
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: ~F.get("terms", i).eqNullSafe(F.get("terms", i - 1)))
    uses = F.transform(
        "ends",
        lambda end, i: F.struct(
            F.get("terms", end - 1).alias("term"),
            (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("bigint").alias("n_uses"),
        ),
    )
    counted = posts.select("post_id", terms.alias("terms")).filter(size > 0).withColumn("ends", ends)
    rows = counted.select("post_id", size.cast("bigint").alias("n_terms"), F.explode(uses).alias("use"))
    return rows.select("use.term", "post_id", "use.n_uses", "n_terms")


def write_index(posts: DataFrame, path: str) -> None:
    """Store the postings of ``posts`` at ``path`` in order of term and post.

    The range of a very frequent term is split by post, so no task holds all posts that use it.
    """
    ordered = postings(posts).repartitionByRange("term", "post_id").sortWithinPartitions("term", "post_id")
    ordered.write.option("parquet.block.size", GROUP_BYTES).parquet(path)


def look_up(index: DataFrame, phrase: str) -> DataFrame:
    """``(post_id, score)`` of the posts that match every term of ``phrase``.

    A bare term also matches its hashtag.  The score is the share of the post's terms that match.
    """
    wanted = phrase.lower().split()
    forms: dict[str, Sequence[str]] = {t: [t] if t.startswith("#") else [t, f"#{t}"] for t in wanted}
    found = index.filter(F.col("term").isin(sorted({f for own in forms.values() for f in own})))
    every = [F.max(F.col("term").isin(list(own))) for own in forms.values()]
    matched = found.groupBy("post_id").agg(
        (F.sum("n_uses") / F.max("n_terms")).alias("score"), F.array(*every).alias("matched")
    )
    return matched.filter(F.forall("matched", lambda m: m)).select("post_id", "score")


def post_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index over each post's first delivery."""
    path = storage.run_dir(spark, "post_search_index") + "/postings"
    write_index(post_dedup(spark, data_dir), path)
    return spark.read.parquet(path)


POST_SEARCH_INDEX_SQL = f"""
WITH t AS (SELECT post_id, {TOKENS_SQL} AS terms FROM ({POST_DEDUP_SQL})),
u AS (SELECT post_id, len(terms) AS n_terms, unnest(terms) AS term FROM t)
SELECT term, post_id, count(*) AS n_uses, n_terms FROM u GROUP BY term, post_id, n_terms
"""
