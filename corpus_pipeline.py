"""Prepares a corpus of documents for training a language model.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns the documents it keeps, with the same columns; the
last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labsieve.llm.stages import drop_near_copies, drop_repeated_passages, encode_documents, keep_known_languages, mix_by_source
from labsieve.llm.tables import saved
from labsieve.sources.lab_tables import read_table

STAGES = [
    ("language ID", keep_known_languages),
    ("near-copies", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("source mixing", mix_by_source),
    ("token IDs", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
