"""The post feed: deduplication, text lines and words, keyword matching, hashtags, delays.

Matching rules live in :mod:`cinestream.functions.keywords`; the first delivery of a post is its
row with the least ``arrived_at`` (rows sharing ``post_id`` and ``arrived_at`` are identical).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.functions.keywords import (
    TRACKED_PHRASES,
    hashtags,
    matched_phrases,
    matches_any,
    post_tokens,
)
from cinestream.functions.parsing import floor_seconds, seconds_between, truncate_ts
from cinestream.functions.text import space_tokens, split_lines, word_runs
from cinestream.operators.aggregates import with_share, word_count as count_words
from cinestream.operators.dedup import latest_by, top_k_per_group
from cinestream.sources.files import text_export, text_scan
from cinestream.sources.tables import read_table

HOUR = 3600


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``post_id``: its earliest delivery."""
    return latest_by(feed, ["post_id"], [F.col("arrived_at").asc()])


def post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_deliveries(posts(spark, data_dir))


_DEDUP_CTE = """
WITH pd AS (SELECT post_id, created_at, arrived_at, author_id, lang, text FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY arrived_at) AS rn FROM posts) WHERE rn = 1)
"""

POST_DEDUP_SQL = _DEDUP_CTE + "SELECT * FROM pd"


def text_lines(feed: DataFrame) -> DataFrame:
    """Each non-NULL text split at LF: ``post_id, line_no, line`` (empty pieces kept)."""
    return feed.filter(F.col("text").isNotNull()).select(
        "post_id", F.posexplode(split_lines(F.col("text"))).alias("_pos", "line")
    ).select("post_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def post_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines(posts(spark, data_dir))


POST_TEXT_LINES_SQL = """
SELECT post_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
FROM (SELECT post_id, string_split(text, chr(10)) AS parts FROM posts WHERE text IS NOT NULL)
"""


def tokenize_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per space-separated word of each line, other columns carried along."""
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, F.explode(space_tokens(F.col(line_col))).alias("word"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_lines(post_text_lines(spark, data_dir)).select("post_id", "word")


# Words of one line: none for an all-space line, else the line without trailing spaces split at
# every single space.
_WORDS_OF_LINE = (
    "CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"
)

TOKENIZE_WORDS_SQL = f"""
WITH l AS (SELECT post_id, unnest(string_split(text, chr(10))) AS line FROM posts WHERE text IS NOT NULL)
SELECT post_id, unnest({_WORDS_OF_LINE}) AS word FROM l
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated word over all lines of the post texts.

    The texts are exported as plain UTF-8 text files and read back one row per line, the way a
    text corpus is counted; the counts are written as a parquet table and returned from it.
    """
    base = storage.run_dir(spark, "word_count")
    feed = posts(spark, data_dir).filter(F.col("text").isNotNull())
    text_export(feed, "text", f"{base}/texts")
    lines = text_scan(spark, f"{base}/texts")
    count_words(tokenize_lines(lines)).write.mode("overwrite").parquet(f"{base}/counts")
    return spark.read.parquet(f"{base}/counts")


WORD_COUNT_SQL = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM posts WHERE text IS NOT NULL),
w AS (SELECT unnest({_WORDS_OF_LINE}) AS word FROM l)
SELECT word, count(*) AS n FROM w GROUP BY word
"""


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts rows (repeats included) whose text matches any tracked phrase."""
    feed = posts(spark, data_dir)
    return feed.filter(matches_any(post_tokens(F.col("text")))).select("post_id", "text")


def remote_keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post and tracked phrase that match as the live feed matched them.

    The feed looked beyond the text, such as at the author's handle, name and description, a quoted
    post and the full addresses of links.  Which of these it weighed is not known, so all
    count, and the terms of a phrase may be spread over them.
    ``in_text`` tells whether the text alone matches, as a capture that keeps only it can see.
    """
    first = first_deliveries(posts(spark, data_dir)).select("post_id", "text")
    context = read_table(spark, data_dir, "post_context")
    addresses = F.regexp_replace(F.array_join("links", " "), "%20|_", " ")
    sent = F.concat_ws(
        " ", "text", "author_handle", "author_name", "author_bio", "quoted_text", addresses
    )
    matched = first.join(context, "post_id", "left").select(
        "post_id",
        matched_phrases(post_tokens(F.col("text"))).alias("_own"),
        F.explode(matched_phrases(post_tokens(sent))).alias("phrase"),
    )
    return matched.select("post_id", "phrase", F.array_contains("_own", F.col("phrase")).alias("in_text"))


def phrase_sql(phrase: str) -> str:
    tests = []
    for term in phrase.split():
        if term.startswith("#"):
            tests.append(f"list_contains(toks, '{term}')")
        else:
            tests.append(f"(list_contains(toks, '{term}') OR list_contains(toks, '#{term}'))")
    return "coalesce(" + " AND ".join(tests) + ", false)"


TOKENS_SQL = r"regexp_extract_all(lower(text), '#?[\p{L}\p{N}_]+')"

KEYWORD_FILTER_SQL = f"""
SELECT post_id, text FROM (SELECT post_id, text, {TOKENS_SQL} AS toks FROM posts)
WHERE {" OR ".join(phrase_sql(p) for p in TRACKED_PHRASES)}
"""


REMOTE_KEYWORD_MATCH_SQL = _DEDUP_CTE + f"""
, sent AS (
  SELECT post_id, pd.text AS own, concat_ws(' ', pd.text, author_handle, author_name, author_bio, quoted_text,
         regexp_replace(array_to_string(links, ' '), '%20|_', ' ', 'g')) AS text
  FROM pd LEFT JOIN post_context USING (post_id)),
t AS (SELECT post_id, {TOKENS_SQL} AS toks, {TOKENS_SQL.replace("text", "own")} AS own_toks FROM sent)
{" UNION ALL ".join(
    f"SELECT post_id, '{p}' AS phrase, {phrase_sql(p).replace('toks', 'own_toks')} AS in_text FROM t WHERE {phrase_sql(p)}"
    for p in TRACKED_PHRASES
)}
"""


def post_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posts row with its 10-second creation bucket and its text (NULL shown as ``null``)."""
    return posts(spark, data_dir).select(
        "post_id",
        floor_seconds(F.col("created_at"), 10).alias("bucket"),
        F.coalesce(F.col("text"), F.lit("null")).alias("text"),
    )


POST_TIME_BUCKETS_SQL = """
SELECT post_id, CAST(floor(epoch_us(created_at) / 10000000) * 10 AS BIGINT) AS bucket,
       coalesce(text, 'null') AS text FROM posts
"""


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts matching each tracked phrase per UTC hour of creation."""
    pd = post_dedup(spark, data_dir)
    hits = pd.select(
        truncate_ts(F.col("created_at"), HOUR).alias("hour"),
        F.explode(matched_phrases(post_tokens(F.col("text")))).alias("phrase"),
    )
    return hits.groupBy("phrase", "hour").agg(F.count(F.lit(1)).alias("n_posts"))


KEYWORD_MATCH_COUNTS_SQL = _DEDUP_CTE + f"""
, t AS (SELECT post_id, created_at, {TOKENS_SQL} AS toks FROM pd),
m AS ({" UNION ALL ".join(f"SELECT '{p}' AS phrase, post_id, created_at FROM t WHERE {phrase_sql(p)}" for p in TRACKED_PHRASES)})
SELECT phrase, date_trunc('hour', created_at) AS hour, count(DISTINCT post_id) AS n_posts
FROM m GROUP BY 1, 2
"""


def _post_hashtags(pd: DataFrame) -> DataFrame:
    """One row per (post, distinct hashtag) with ``uses``, the hashtag's occurrences in the post."""
    tagged = pd.select("post_id", "author_id", "created_at", hashtags(post_tokens(F.col("text"))).alias("_tags"))
    return tagged.select(
        "post_id",
        "author_id",
        "created_at",
        F.explode(F.array_distinct("_tags")).alias("hashtag"),
        "_tags",
    ).select(
        "post_id",
        "author_id",
        "created_at",
        "hashtag",
        F.size(F.filter("_tags", lambda t: t == F.col("hashtag"))).alias("uses"),
    )


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased hashtag: uses, distinct posts and distinct authors."""
    per_post = _post_hashtags(post_dedup(spark, data_dir))
    per_author = per_post.groupBy("hashtag", "author_id").agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("posts")
    )
    return per_author.groupBy("hashtag").agg(
        F.sum("uses").alias("n_uses"),
        F.sum("posts").alias("n_posts"),
        F.count(F.lit(1)).alias("n_authors"),
    )


_TAGS_CTE = f"""
, tg AS (SELECT post_id, author_id, created_at, unnest(list_filter({TOKENS_SQL}, lambda x: starts_with(x, '#'))) AS hashtag
         FROM pd)
"""

HASHTAG_COUNTS_SQL = _DEDUP_CTE + _TAGS_CTE + """
SELECT hashtag, count(*) AS n_uses, count(DISTINCT post_id) AS n_posts, count(DISTINCT author_id) AS n_authors
FROM tg GROUP BY hashtag
"""


def top_hashtags_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hashtags used by most distinct posts in each UTC hour (ties by hashtag)."""
    per_post = _post_hashtags(post_dedup(spark, data_dir))
    counts = per_post.groupBy(
        truncate_ts(F.col("created_at"), HOUR).alias("hour"), "hashtag"
    ).agg(F.count(F.lit(1)).alias("n_posts"))
    order = [F.col("n_posts").desc(), F.col("hashtag").asc()]
    return top_k_per_group(counts, ["hour"], order, 5).select("hour", "rank", "hashtag", "n_posts")


TOP_HASHTAGS_PER_HOUR_SQL = _DEDUP_CTE + _TAGS_CTE + """
, c AS (SELECT date_trunc('hour', created_at) AS hour, hashtag, count(DISTINCT post_id) AS n_posts
        FROM tg GROUP BY 1, 2)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n_posts DESC, hashtag) AS rank FROM c)
WHERE rank <= 5
"""


def posts_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored language code: distinct posts and distinct authors."""
    per_author = post_dedup(spark, data_dir).groupBy("lang", "author_id").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return per_author.groupBy("lang").agg(
        F.sum("posts").alias("n_posts"), F.count(F.lit(1)).alias("n_authors")
    )


POSTS_PER_LANG_SQL = _DEDUP_CTE + """
SELECT lang, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors FROM pd GROUP BY lang
"""


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct posts, first and last creation time, and share of all posts."""
    per_author = post_dedup(spark, data_dir).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return with_share(per_author, "n_posts")


AUTHOR_ACTIVITY_SQL = _DEDUP_CTE + """
SELECT author_id, count(*) AS n_posts, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) / sum(count(*)) OVER () AS share
FROM pd GROUP BY author_id
"""


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts first delivered more than a minute after they were written."""
    lag = seconds_between(F.col("created_at"), F.col("arrived_at"))
    return (
        post_dedup(spark, data_dir)
        .select("post_id", "created_at", "arrived_at", lag.alias("lag_seconds"))
        .filter(F.col("lag_seconds") > 60)
    )


LATE_POSTS_SQL = _DEDUP_CTE + """
SELECT post_id, created_at, arrived_at, (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS lag_seconds
FROM pd WHERE (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 > 60
"""


def post_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored language code: posts with text, mean and longest length, mean words."""
    texts = post_dedup(spark, data_dir).filter(F.col("text").isNotNull())
    return texts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(F.char_length("text")).alias("mean_chars"),
        F.max(F.char_length("text")).alias("max_chars"),
        F.avg(F.size(word_runs(F.col("text")))).alias("mean_words"),
    )


POST_LENGTH_STATS_SQL = _DEDUP_CTE + r"""
SELECT lang, count(*) AS n_posts, avg(length(text)) AS mean_chars, CAST(max(length(text)) AS INTEGER) AS max_chars,
       avg(len(regexp_extract_all(text, '[^ \t\r\n]+'))) AS mean_words
FROM pd WHERE text IS NOT NULL GROUP BY lang
"""
