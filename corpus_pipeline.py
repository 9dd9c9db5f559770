"""Pipeline from raw documents to packed training tokens: filter, deduplicate, redact and pack.

Each stage takes a SparkSession, the output of the previous stage, and the source directory.
All but the last preserve the input columns and keep ``n_chars`` consistent with the text.
Null text is treated as empty, and empty input gives empty output. From the second stage on, rows
with a null ``doc_id`` are dropped and rows are deduplicated by ``doc_id``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.sql import quoted
from lotline.llm import queries
from lotline.llm.minhash_dedup import drop_near_duplicates
from lotline.llm.packing import pack_pieces
from lotline.llm.paragraph_dedup import remove_repeated_paragraphs
from lotline.llm.quality import score_quality
from lotline.llm.secret_scan import redact_secrets
from lotline.llm.tokenization import tokenize_into_pieces
from lotline.sources.storage import stage_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or dissimilar to the source's trusted documents."""
    scored_df = score_quality(
        _pack_extra_columns(docs), queries.read_trusted_doc_ids(spark, sf_dir)
    )
    return _unpack_extra_columns(scored_df.filter("kept"), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs).select(*map(quoted, docs.columns))


def cut_repeated_paragraphs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate paragraphs and passages, and drop documents that become blank as a result."""
    deduped_df = remove_repeated_paragraphs(_pack_extra_columns(docs))
    return _recompute_n_chars(
        _unpack_extra_columns(
            deduped_df.filter(r"size(removed) = 0 OR text RLIKE '\\S'"), docs
        )
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials detected by the rules or the learned formats. No documents are dropped."""
    return _recompute_n_chars(
        redact_secrets(docs, queries.fit_corpus_secret_formats(docs))
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    chunks_df = tokenize_into_pieces(
        docs,
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.SEQUENCE_TOKENS,
    )
    return pack_pieces(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_paragraphs),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the :data:`STAGES` on the source documents, materializing each result in shared storage."""
    return _materialize_stages(STAGES, spark, sf_dir)


def _materialize_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Return the last stage's materialized output. Its staged input is deleted after the write."""
    if not stages:
        return queries.read_corpus_table(spark, sf_dir)
    *upstream_stages, (name, stage_fn) = stages
    return stage_result(
        spark,
        lambda: stage_fn(
            spark, _materialize_stages(upstream_stages, spark, sf_dir), sf_dir
        ),
        name,
    )


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so that an operator's output cannot overwrite them."""
    extra_columns = [quoted(column) for column in docs.columns if column != "text"]
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias("others"))


def _unpack_extra_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(
        *(c if c == "text" else F.col("others")[c].alias(c) for c in docs.columns)
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
