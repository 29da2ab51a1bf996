"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes `(spark, docs, data_dir)`, where `data_dir` contains the `documents`, `labels` and `benchmark`
tables. All stages but the last are filters that return rows unchanged, including any extra columns. Null text is
treated as empty, null IDs and languages are treated as regular values, text is never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm import queries
from tripstrata.llm.decontamination import drop_contaminated
from tripstrata.llm.exact_dedup import drop_exact_duplicates
from tripstrata.llm.packing import assemble_sequences, pack_pieces
from tripstrata.llm.quality import drop_low_quality
from tripstrata.llm.simhash import drop_near_duplicates
from tripstrata.session import build_session
from tripstrata.sources.datasets import read_with_file_schema
from tripstrata.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents above their language's perplexity threshold. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, queries.read_trusted_ids(spark, data_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, queries.read_benchmark_items(spark, data_dir))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return each piece with its token IDs and sequence position."""
    return pack_pieces(queries.build_sequence_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each output to shared storage for the next stage."""
    docs = read_with_file_schema(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, data_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and save one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(arguments)
    assemble_sequences(
        run_pipeline(build_session("corpus"), args.data_dir)
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
