"""Schemas and field rules for the account and friend-list JSON exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers inside ``stats`` are read as text so that both JSON numbers and digit strings survive
# and can be converted by one rule.
ACCOUNT_SCHEMA = (
    "_id STRING, username STRING, tags ARRAY<STRING>, "
    "stats STRUCT<wins: STRING, posts: STRING>, updated STRING"
)
FRIEND_SCHEMA = "_id STRING, friends ARRAY<STRING>, exported STRING"


def is_json_object(body: Column) -> Column:
    """True when the text is one JSON object: not cut short, no other value, nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def json_integer(col: Column) -> Column:
    """A JSON number or a digit string as a 64-bit integer; anything else NULL."""
    t = F.trim(col)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def iso_timestamp(col: Column) -> Column:
    """ISO-8601 text such as ``2022-03-07T23:08:55Z`` as a timestamp, NULL when it does not parse."""
    return F.try_to_timestamp(col)
