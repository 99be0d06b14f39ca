"""A bounded, repeatable sample of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, n: int, id_column: str = "doc_id") -> DataFrame:
    """``label`` and ``text`` of the ``n`` labelled documents whose ids hash lowest.

    Null ids and labels are left out; of repeated labels the largest counts. At most ``n``
    ids are broadcast.
    """
    chosen = labels.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(id_column).alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(n)
    texts = docs.select(F.col(id_column).alias("id"), F.col("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("label", "text")
