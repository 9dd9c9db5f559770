"""Queries that apply the corpus operators to the tables in a source folder, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import warc
from lotline.llm.credential_formats import generate_synthetic_credentials
from lotline.llm.embedding_dedup import find_near_duplicate_vectors
from lotline.llm.licenses import scan_licenses
from lotline.llm.minhash_dedup import near_duplicate_classes
from lotline.llm.packing import pack_pieces
from lotline.llm.paragraph_dedup import remove_repeated_paragraphs
from lotline.llm.piece_codec import PieceCodec, encode_and_verify
from lotline.llm.quality import score_quality
from lotline.llm.secret_scan import (
    SECRET_RULES,
    SecretFormats,
    find_secrets,
    fit_secret_formats,
    extract_rule_credentials,
)
from lotline.llm.shingles import SimilarityConfig
from lotline.llm.spans import total_span_length
from lotline.llm.suffix_dedup import remove_repeated_strings
from lotline.llm.tokenization import tokenize_into_pieces
from lotline.sources.storage import join_path, new_scratch_path, stage

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB reference query for the expected output of archived_pages.
ARCHIVED_PAGES_SQL = """
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages)
"""


def read_corpus_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<source>/<table_name>.parquet``."""
    return spark.read.parquet(join_path(source, f"{table_name}.parquet"))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def read_trusted_doc_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    return (
        read_corpus_table(spark, source, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def fit_corpus_secret_formats(docs: DataFrame) -> SecretFormats:
    """Fit secret formats on synthetic examples of well-known credentials and on rule matches in ``docs``."""
    return fit_secret_formats(
        extract_rule_credentials(docs).union(
            generate_synthetic_credentials(docs.sparkSession)
        ),
        docs,
    )


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, to a scratch path by default, and read them back.

    Returns each page's payload size and digest, its record type and, for revisits, the original page id.
    """
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, source, "pages"), folder)
    records = warc.select_records(warc.scan_archives(spark, folder)).select(
        F.col("fields")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *("record_type", "record_id", "refers_to_id"),
    )
    resolved = warc.resolve_revisits(
        stage(records, "records"), ["page_id", "payload_bytes", "payload_digest"]
    )
    refers_to = F.when(
        F.col("record_type") == "revisit", F.col("original.page_id")
    ).alias("refers_to")
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        refers_to,
    )


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's neighbour count at a cosine similarity threshold of 0.95, and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, source, "embeddings"))


def document_piece_ids(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its exact text."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL, tokenizer_folder))
    encoded = encode_and_verify(
        read_corpus_table(spark, source).select("doc_id", "text"), codec
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio (trusted vs. raw) and filter result."""
    docs = read_corpus_table(spark, source).select("doc_id", "text")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(docs, read_trusted_doc_ids(spark, source))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% similarity over four-word shingles."""
    return near_duplicate_classes(
        read_corpus_table(spark, source), SimilarityConfig(shingle_words=4)
    )


def deduplicated_paragraphs(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without previously seen paragraphs and passages, plus the removed spans."""
    deduplicated = remove_repeated_paragraphs(
        read_corpus_table(spark, source).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", total_span_length("removed"))


def deduplicated_strings(spark: SparkSession, source: str) -> DataFrame:
    """Return how many bytes of each document are in duplicated 200-byte substrings, and a digest of the rest."""
    return remove_repeated_strings(
        read_corpus_table(spark, source).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length("remaining") + total_span_length("removed")).alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the detection confidence."""
    return scan_licenses(read_corpus_table(spark, source))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those matches, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    docs = read_corpus_table(spark, source).select("doc_id", "text")
    return find_secrets(docs, fit_corpus_secret_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a training sequence."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, source), tokenizer_path, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
