"""Queries that run the corpus operators with default settings, given a session and a data directory.

Queries that can be expressed in SQL are followed by their DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.bpe import BytePairCodec, token_id_count
from forecourt.llm.digest_index import DigestIndex
from forecourt.llm.licenses import with_licenses
from forecourt.llm.main_text import main_text
from forecourt.llm.mixing import SourceMixture
from forecourt.llm.near_duplicates import find_near_duplicates
from forecourt.llm.pii import PiiDetector
from forecourt.llm.pii_candidates import PII_TYPES
from forecourt.llm.pii_examples import generate_synthetic_examples
from forecourt.llm.quality import QualityFilter, TextClassifier
from forecourt.llm.token_counts import with_token_counts
from forecourt.llm.vocabularies import resolve_tokenizer_path
from forecourt.queries.tables import table
from forecourt.runtime import scratch_folder, repartition_small_scan

SOURCE_MIX = SourceMixture(weights=(5, 2, 1), share=1.0, max_epochs=3)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FIRST_BATCH = "first"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def create_digest_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, scratch_folder(spark, "digest-index"))


def fit_quality_filter(docs: DataFrame, data_dir: str) -> QualityFilter:
    """Fit a quality filter. Documents have no URL, so ``source`` is the host and ``lang`` the path."""
    classifier = TextClassifier.fit(docs, table(docs.sparkSession, data_dir, "labels"))
    return QualityFilter(classifier, host="source", path="lang")


def load_multilingual_codec() -> BytePairCodec:
    return BytePairCodec.load(resolve_tokenizer_path(BPE_RANKS_FILE))


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(entries, ",")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return (
        create_digest_index(spark)
        .add(documents(spark, data_dir), FIRST_BATCH)
        .drop("row_key")
    )


EXACT_DUPLICATES_SQL = r"""
    WITH digests AS (
        SELECT doc_id,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
        FROM documents)
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, digest AS text_sha256
    FROM digests WINDOW same AS (PARTITION BY digest)"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good from its text, source and language."""
    docs = documents(spark, data_dir)
    return (
        fit_quality_filter(docs, data_dir)
        .score(repartition_small_scan(docs))
        .drop("row_key")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and their offsets."""
    return with_licenses(repartition_small_scan(documents(spark, data_dir))).select(
        "doc_id",
        "license",
        "coverage",
        F.size("matches").cast("bigint").alias("n_matches"),
        _format_spans(F.col("matches"), "license").alias("matches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mixture whose source weights cycle through 5, 2, 1."""
    return SOURCE_MIX.plan(documents(spark, data_dir)).drop("row_key")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_scan(table(spark, data_dir, "pages"))
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document. Return counts and a digest of well-formed matches, plus all ``spans``."""
    detections = PiiDetector.fit(generate_synthetic_examples(spark)).scan(
        documents(spark, data_dir)
    )
    well_formed_spans = F.expr("filter(spans, span -> span.is_certain)")
    counts = (
        F.expr(
            f"bigint(size(filter(spans, span -> span.is_certain AND span.kind = '{pii_type}')))"
        )
        for pii_type in PII_TYPES
    )
    return detections.select(
        "doc_id",
        *(count.alias(f"n_{pii_type}") for pii_type, count in zip(PII_TYPES, counts)),
        F.sha2(_format_spans(well_formed_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = repartition_small_scan(documents(spark, data_dir))
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = with_token_counts(docs, tokenizer_path, CONTEXT_TOKENS)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates and flag the document to keep in each group."""
    return find_near_duplicates(
        repartition_small_scan(documents(spark, data_dir))
    ).drop("row_key")


NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT shared.doc_id, other
        FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
        WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    round_trip = load_multilingual_codec().round_trip("text").alias("both")
    round_trip_df = (
        repartition_small_scan(documents(spark, data_dir))
        .select("doc_id", round_trip)
        .select("doc_id", "both.*")
    )
    return round_trip_df.select(
        "doc_id",
        token_id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
