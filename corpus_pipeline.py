"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is written and
reread before the next one starts, so a lost executor never costs more than one stage. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.decontaminate import without_leaks
from pricetide.llm.line_rules import keep_good_documents, train_line_field
from pricetide.llm.near_duplicates import near_duplicates
from pricetide.llm.packing import pack, token_pieces
from pricetide.llm.personal_data import masked_documents
from pricetide.llm.shared import Workspace, fresh_name, read_table
from pricetide.llm.tokens import tokenizer_file


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, train_line_field(docs, read_table(spark, folder, "labels")))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents are near duplicates when they share 80% of their shingles or more. Exactly one
    row of a group stays, also where rows repeat an id or have none; an id comes before none.
    """
    work = Workspace(spark, "distinct-documents")
    key = fresh_name("row_key", docs.columns)
    keyed = work.write(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    groups = near_duplicates(keyed, percent=80, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def personal_data_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return masked_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token pieces into as few sequences as possible."""
    return pack(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write(stage(spark, docs, folder), f"stage_{number}")
        if number:
            work.drop(f"stage_{number - 1}")
    return docs
