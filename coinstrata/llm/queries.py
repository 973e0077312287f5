"""Queries that run each operator with production settings on the full tables of a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm import recipe
from coinstrata.llm.decontamination import find_leaks, flag_contaminated
from coinstrata.llm.html_extraction import extract_main_text
from coinstrata.llm.jaccard_join import jaccard_groups
from coinstrata.llm.line_dedup import remove_frequent_lines
from coinstrata.llm.quality_classifier import QualityClassifier
from coinstrata.llm.quality_rules import assess_quality
from coinstrata.llm.recipe import read_table
from coinstrata.llm.substring_dedup import remove_repeats
from coinstrata.llm.token_files import with_checksums
from coinstrata.llm.toxicity import ToxicityModel

PREDICTION_THRESHOLD = 0.7


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop(
        "clean_text", "document"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the most complete match for each."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(documents, leaks)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, holding out a quarter of the documents, and score them all."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = QualityClassifier.train(
        documents, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _build_predictions(model.score(documents), held_out)


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and return per-document counts and digests."""
    deduplicated = remove_frequent_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return deduplicated.select("doc_id", "n_lines", "n_dropped", _digest("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files, read them back and return each document's position and checksum."""
    return with_checksums(recipe.encode(read_table(spark, data_dir, "documents")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return per-document counts and digests."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    return deduplicated.select("doc_id", "n_words", "n_removed", _digest("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model, holding out a third of the documents, and score them all."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.train(
        documents, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    n_offending = F.size("offending").cast("long").alias("n_offending_sentences")
    return _build_predictions(model.score(documents), held_out, n_offending)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = recipe.plan_training_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _build_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def _digest(text: str) -> Column:
    return F.sha2(text, 256).alias("kept_sha256")
