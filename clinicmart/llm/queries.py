"""Queries that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from clinicmart.llm.embedding_dedup import find_embedding_duplicates
from clinicmart.llm.html_extraction import extract_main_text
from clinicmart.llm.order_minhash import cluster_near_duplicates
from clinicmart.llm.piece_lattice import PieceVocabulary
from clinicmart.llm.piece_sampling import sample_segmentations
from clinicmart.llm.pii import STRUCTURED_PII_KINDS, fit_tagger, with_pii_spans
from clinicmart.llm.pii_examples import generate_training_examples
from clinicmart.llm.quality import (
    fit_quality_model,
    with_quality_score,
    with_text_statistics,
)
from clinicmart.llm.suffix_dedup import remove_repeated_passages
from clinicmart.llm.tasks import store
from clinicmart.llm.token_records import (
    TokenEncoder,
    read_token_records,
    write_token_records,
)
from clinicmart.llm.toxicity import fit_toxicity_model, with_toxicity_score
from clinicmart.llm.winnowing import find_contamination
from clinicmart.runtime.scratch import scratch_folder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_column`` (aliased to ``label``), excluding the 20% held out for evaluation."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def tokenizer_path(file_name: str) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(
            array_join(array_sort(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a hash of the deduplicated text."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back each record's location, length and checksum."""
    output_dir = scratch_folder(spark, "token-records")
    encoder = TokenEncoder(tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID)
    write_token_records(_read_documents(spark, data_dir), encoder, output_dir)
    return read_token_records(spark, output_dir, with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and predict the probability that each document is high quality."""
    statistics_df = store(
        with_text_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(
        statistics_df.join(read_training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _select_predictions(
        with_quality_score(statistics_df, model), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and predict the probability that each document is toxic."""
    documents_df = _read_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents_df, read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        with_toxicity_score(documents_df, model), TOXICITY_THRESHOLD
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component and whether to keep it."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_repeated_blocks")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with a round-trip check for each."""
    return sample_segmentations(
        _read_documents(spark, data_dir),
        PieceVocabulary(tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the structured spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return with_pii_spans(
        _read_documents(spark, data_dir), fit_tagger(generate_training_examples(spark))
    ).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in STRUCTURED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*STRUCTURED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _array_size(column: Column | str) -> Column:
    return size(column).cast("bigint")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
