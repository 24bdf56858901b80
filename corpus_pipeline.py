"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote, so a failed run can go on from the last
complete table, and each works on every row that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestream import storage
from cinestream.llm.mixing import mixed_documents
from cinestream.llm.packing import packed_corpus
from cinestream.llm.pseudonyms import private_documents
from cinestream.llm.quality_rules import good_documents
from cinestream.llm.simhash import first_of_each_group
from cinestream.sources.tables import read_table

STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", first_of_each_group),
    ("pseudonyms", private_documents),
    ("source mix", mixed_documents),
    ("packing", packed_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result has one row per packed piece."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
