"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the documents schema, including any extra columns. Null text is treated as
empty and dropped during source mixing, which excludes documents with no words. A null source forms
its own group, null ids sort last in tie-breaks, and duplicate rows are removed in the second stage.
Text is never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--resume]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import queries
from forecourt.llm.bpe import token_id_count
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.runtime import scratch_folder, repartition_small_scan
from forecourt.session import build_session
from forecourt.sources.store import is_written, read_table, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return queries.fit_quality_filter(docs, sf_dir).apply(repartition_small_scan(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return queries.create_digest_index(spark).deduplicate(docs, queries.FIRST_BATCH)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words."""
    return queries.SOURCE_MIX.apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize text into ``token_ids`` (little-endian 32-bit integers) and add a token count."""
    token_ids = queries.load_multilingual_codec().encode("text").alias("token_ids")
    encoded_df = repartition_small_scan(docs).select(
        "doc_id", "lang", "source", token_ids
    )
    return encoded_df.withColumn("n_tokens", token_id_count("token_ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_texts),
]


def run_stages(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> DataFrame:
    """Write each stage's output to a subdirectory named after it and return the final output.

    With ``resume``, restart from the first stage that a previous run did not complete.
    """
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if resume := resume and is_written(spark, stage_dir):
            docs = read_table(spark, stage_dir)
        else:
            docs = write_table(stage(spark, docs, sf_dir), stage_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing to the shared scratch directory."""
    return run_stages(spark, sf_dir, scratch_folder(spark, "corpus"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages already finished"
    )
    args = parser.parse_args()
    encoded_df = run_stages(build_session(), args.data, args.output, args.resume)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
