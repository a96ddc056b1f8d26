"""Clean and tokenize raw documents for model training.

Toxicity filtering runs first, so deduplication never keeps a toxic document as the canonical copy.
Benchmark decontamination runs before PII redaction alters the text. Each stage takes a Spark session,
the previous stage's output, and the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clinicmart.llm.order_minhash import drop_near_duplicates
from clinicmart.llm.piece_lattice import PieceVocabulary
from clinicmart.llm.piece_sampling import sample_segmentations
from clinicmart.llm.pii import fit_tagger, redact_pii
from clinicmart.llm.pii_examples import generate_training_examples
from clinicmart.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    tokenizer_path,
    read_training_labels,
)
from clinicmart.llm.tasks import store
from clinicmart.llm.toxicity import drop_toxic, fit_toxicity_model
from clinicmart.llm.winnowing import drop_contaminated


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted = redact_pii(docs, fit_tagger(generate_training_examples(spark)))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, returning one row per encoding."""
    return sample_segmentations(
        docs, PieceVocabulary(tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
