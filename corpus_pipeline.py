"""From raw documents to packed training sequences, in four stages.

Every stage reads what the one before it wrote: quality rules drop poor
documents, near-duplicates leave one document of each group, passages that an
earlier document holds are cut, and the rest is tokenised and packed.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.curve_packing import pack_along_curve
from tallyframe.llm.near_duplicates import without_near_duplicates
from tallyframe.llm.quality_rules import judge_quality
from tallyframe.llm.repeated_text import remove_repeated_text
from tallyframe.llm.token_ids import default_tokenizer
from tallyframe.session import checkpoint_root
from tallyframe.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Documents count as near-duplicates from a similarity of 0.80.
    Which row stays is decided by row, so different texts under one id both stay.
    """
    return without_near_duplicates(docs, similarity_percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without text go.

    ``n_chars``, where there is one, is counted anew.
    """
    cut = remove_repeated_text(docs, whole_characters=True)
    text = F.decode("kept", "UTF-8")
    cut = cut.withColumn("text", text).where(F.trim("text") != "")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences along a similarity curve."""
    return pack_along_curve(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
