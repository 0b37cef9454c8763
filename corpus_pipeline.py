"""From raw documents to packed training sequences: filter, drop near-duplicates, pack.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ashmap.llm import packing, quality, simhash, toxicity
from ashmap.llm.jobs import TOKENIZER, shared_text
from ashmap.session import drop_copy, write_copy
from ashmap.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learned from the ``labels`` table doesn't call toxic."""
    return toxicity.remove_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the documents themselves."""
    return quality.remove_poor(docs, quality.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are at most two bits apart."""
    return simhash.keep_first(spark, docs, shingle=3, limit=2)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 1,024 tokens, with their token ids."""
    return packing.pack(docs, shared_text(TOKENIZER), with_ids=True)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near-duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs, path = read_table(spark, folder, "documents"), None
    for _, stage in STAGES:
        (docs, path), before = write_copy(spark, stage(spark, docs, folder)), path
        if before:
            drop_copy(spark, before)
    return docs
