"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet between the
two, so a stop costs one stage at most and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.jobs import pack_documents
from tenderscope.llm.near_duplicates import near_duplicates
from tenderscope.llm.quality_rules import judge_quality
from tenderscope.llm.repeated_text import remove_repeated_text
from tenderscope.llm.scratch import Scratch


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole row but its text as `row`, so that no column name can clash."""
    others = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text"))
    return docs.select("doc_id", "text", others.alias("row"))


def _joined(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, from what `_apart` made of them."""
    return parts.select(*(F.col("text") if x == "text" else F.col("row").getField(x).alias(x) for x in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base limits and the rules learned from the labels.

    Null and blank texts fail the base limits. Repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _joined(judge_quality(_apart(docs), labels).where("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8).

    Null and blank texts and rows without doc_id are nobody's duplicates and stay; rows that
    share a doc_id stay or go together.
    """
    others = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere too.

    A character that a cut divides goes as a whole. All rows stay, if only in part, and those
    without doc_id or text as they are. Where documents have n_chars, it follows the text.
    """
    cut = remove_repeated_text(_apart(docs), length=200, whole_characters=True)
    changed = F.col("n_removed") > 0
    row = F.col("row")
    text = F.when(changed, F.col("kept_bytes").cast("string")).otherwise(F.col("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        row = row.withField("n_chars", F.when(changed, F.length(text).cast(kind)).otherwise(F.col("row.n_chars")))
    return _joined(cut.select(text.alias("text"), row.alias("row")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
