"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.llm.credentials import SecretScanner
from routerisk.llm.decontamination import drop_contaminated
from routerisk.llm.near_duplicates import drop_near_duplicates
from routerisk.llm.packing import pack_documents
from routerisk.llm.queries import (
    TOXICITY_THRESHOLD,
    default_tokenizer,
    read,
    load_training_labels,
)
from routerisk.llm.toxicity import ToxicityModel
from routerisk.operators.staging import stage
from routerisk.sources.folders import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Keeps all documents if there are no toxic labels."""
    return docs.filter(
        ToxicityModel.fit(docs, load_training_labels(spark, sf_dir)).score(spark)
        < TOXICITY_THRESHOLD
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID per near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or modified benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No rows are dropped, and null text stays null."""
    redacted = docs.withColumn("text", SecretScanner.fit(docs).redacted(spark))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks, with token IDs, into sequences. Null text is treated as empty."""
    return pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to Parquet and read by the next."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with Folder.temporary(spark) as folder:
        for name, transform in cleaning_stages:
            docs = folder.write_table(name, transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
