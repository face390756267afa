"""Jobs over a data folder: each takes (spark, folder) and returns a table of results.

The folder holds documents, labels, pages, conversations and embeddings as Parquet. Jobs
that tokenise read the tokenizer files in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.bpe import encoding_digests
from tenderscope.llm.chat import format_conversations
from tenderscope.llm.example_votes import score_by_examples
from tenderscope.llm.lexical_search import rank_documents
from tenderscope.llm.near_duplicates import near_duplicates
from tenderscope.llm.nearest_vectors import nearest_vectors
from tenderscope.llm.packing import pack_pieces, token_pieces
from tenderscope.llm.page_text import extract_main_text
from tenderscope.llm.quality_rules import judge_quality
from tenderscope.llm.repeated_text import remove_repeated_text
from tenderscope.llm.scratch import Scratch
from tenderscope.llm.sharding import shard_by_mixture
from tenderscope.llm.token_files import read_token_files, write_token_files
from tenderscope.llm.vector_codes import encode_vectors

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document at a similarity of 0.85, and which one to keep."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat in the corpus."""
    cut = remove_repeated_text(_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    size = F.octet_length("kept_bytes").cast("long") + F.col("n_removed")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files and report where each document stands in them."""
    target = f"{Scratch(spark, 'token-corpus').folder}/files"
    files = write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, target)
    return read_token_files(files, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without those that are the start of a longer one."""
    return format_conversations(_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether base limits and learned rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return encoding_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences; each piece with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    measured = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(Scratch(spark, "packing").save(measured, "pieces"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and place in it of each document or piece of one."""
    return pack_documents(spark, _table(spark, folder, "documents"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the documents with equal row counts and equal shares of each source."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    dealt = shard_by_mixture(rows, 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of four bytes for all vectors, with the error of each and of its label's vectors."""
    coded, books = encode_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = Scratch(spark, "codes").save(coded, "coded")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 50)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels.

    Documents whose id has a checksum of 2 modulo 4 are held out, to measure the scores on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_by_examples(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
