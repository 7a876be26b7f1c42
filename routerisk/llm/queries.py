"""Queries that run the corpus operators on a directory of tables with default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs, quote_all
from routerisk.llm import packing
from routerisk.llm.cross_entropy import cross_entropy_difference
from routerisk.llm.decontamination import with_benchmark_matches
from routerisk.llm.learning import held_out
from routerisk.llm.licences import LicenceClassifier
from routerisk.llm.near_duplicates import near_duplicates
from routerisk.llm.page_templates import extract_main_text
from routerisk.llm.quality import QualityModel
from routerisk.llm.top_k import quantise_embeddings, top_k
from routerisk.llm.toxicity import ToxicityModel
from routerisk.operators.lookup import filter_by_keys
from routerisk.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings`, `pages` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").filter(~held_out())


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the top 10 quantised embeddings by inner product for each ID divisible by `query_every`."""
    vectors = quantise_embeddings(read(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % query_every == 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, excluding the 20% holdout set from training."""
    documents = read(spark, data_dir, "documents")
    model = ToxicityModel.fit(documents, load_training_labels(spark, data_dir))
    return _classify_documents(documents, model.score(spark), TOXICITY_THRESHOLD)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token IDs."""
    chunks = packing.pack_documents(
        read(spark, data_dir, "documents"), tokenizer_file or default_tokenizer()
    )
    return chunks.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text, along with its length."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, excluding the 20% holdout set from training."""
    documents = read(spark, data_dir, "documents")
    model = QualityModel.fit(documents, load_training_labels(spark, data_dir))
    return _classify_documents(documents, model.score(spark), QUALITY_THRESHOLD)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, the number of notices needing review, and all notices."""
    documents = read(spark, data_dir, "documents")
    with_notices = documents.select(
        "doc_id", LicenceClassifier.fit(documents).notices(spark).alias("notices")
    )
    return with_notices.selectExpr(
        "doc_id",
        "array_join(sort_array(array_distinct(filter(notices, one -> one.confirmed).family)), ',') AS families",
        "size(filter(notices, one -> NOT one.confirmed)) AS n_unconfirmed",
        "to_json(notices) AS notices",
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference. Lower means closer to those labelled high-quality and non-toxic."""
    documents = read(spark, data_dir, "documents")
    target_ids = (
        load_training_labels(spark, data_dir)
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    return cross_entropy_difference(documents, filter_by_keys(documents, target_ids))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    with_matches = with_benchmark_matches(documents, read(spark, data_dir, "benchmark"))
    return with_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
        "array_min(matches.edits) AS fewest_edits",
    )


QUERIES = (
    nearest_embeddings,
    toxicity_scores,
    packed_pieces,
    page_texts,
    duplicate_groups,
    quality_scores,
    licence_findings,
    target_likeness,
    benchmark_overlap,
)


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", *aliased_exprs(held_out=held_out(), score=score)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
