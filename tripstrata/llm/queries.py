"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents`, `labels`, `benchmark` and `pages`. When an operator produces token ids,
the query returns their checksum instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.decontamination import flag_contaminated, split_question_answer
from tripstrata.llm.exact_dedup import find_exact_duplicates
from tripstrata.llm.licenses import scan_licenses, train_classifier
from tripstrata.llm.packing import split_into_pieces, pack_pieces
from tripstrata.llm.quality import score_quality
from tripstrata.llm.sharding import shard_documents
from tripstrata.llm.simhash import find_near_duplicates
from tripstrata.llm.token_files import read_token_files, write_token_files
from tripstrata.llm.tokenizing import BroadcastTokenizer, get_tokenizer_path
from tripstrata.llm.url_filter import classify_urls
from tripstrata.operators.frames import create_report_df
from tripstrata.sources.datasets import read_with_file_schema
from tripstrata.sources.scratch import scratch_path

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 0
SEQUENCE_END_ID = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
NUM_SHARDS = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_file_schema(spark, data_dir, "documents")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_with_file_schema(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_question_answer(read_with_file_schema(spark, data_dir, "benchmark"))


def build_sequence_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in one sequence, each with its token ids and their checksum."""
    tokenizer = BroadcastTokenizer.load(
        docs.sparkSession, get_tokenizer_path(TOKENIZER)
    )
    return split_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, SEQUENCE_END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    rules = create_report_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_with_file_schema(spark, data_dir, "pages"), rules)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items have leaked into each document."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer = BroadcastTokenizer.load(spark, get_tokenizer_path(TOKENIZER))
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer, FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    assigned = shard_documents(
        _read_documents(spark, data_dir), NUM_SHARDS, text_crc32=checksum
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's sequence id and offset."""
    return pack_pieces(
        build_sequence_pieces(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return score_quality(
        _read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    ).drop("text_hash")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family declared in each document, or `unknown`."""
    docs = _read_documents(spark, data_dir)
    return scan_licenses(docs, train_classifier(docs))
