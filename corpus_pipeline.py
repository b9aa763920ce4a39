"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` is what
the step before kept, and all but the last return documents with unchanged columns. ``run`` applies
them to the documents of a folder and writes every step's result to the cluster's shared folder.
The sequences' token ids are written to the output folder, where they stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.decontaminate import remove_contaminated
from mercato.llm.jobs import END_ID, table, word_encoder
from mercato.llm.language_id import keep_identified, learn_languages
from mercato.llm.line_spread import remove_spread_lines
from mercato.llm.packing import training_sequences
from mercato.llm.simhash import keep_one_of_each_group
from mercato.llm.staging import written
from mercato.llm.token_files import token_ids
from mercato.session import output_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told, learned from the labelled ones."""
    return keep_identified(docs, learn_languages(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return remove_spread_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the training sequences to ``<output>/training_sequences``; returns every document's places in them."""
    places, _ = training_sequences(token_ids(docs, word_encoder(), END_ID), path=f"{output_dir(spark)}/training_sequences")
    return places


STAGES = [
    ("language", identified),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_copies),
    ("benchmark passages", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
