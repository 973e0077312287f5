"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the data folder. Its result is
checkpointed to the shared scratch folder, so losing an executor requires recomputing at most the
current stage. All stages except the last preserve their input columns, and every stage returns an
empty DataFrame for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm import recipe
from coinstrata.llm.decontamination import drop_contaminated, find_leaks
from coinstrata.llm.jaccard_join import drop_near_duplicates
from coinstrata.llm.mixing import replicate_rows
from coinstrata.llm.quality_rules import assess_quality
from coinstrata.operators.reuse import workspace
from coinstrata.session import build_session
from coinstrata.sources.folders import list_names


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop low-quality documents, including null and empty ones, and strip boilerplate."""
    cleaned_doc = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", F.length("clean_text").cast("long")
        )
    return (
        assess_quality(docs)
        .filter("kept")
        .select(cleaned_doc.alias("kept"))
        .select("kept.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ``doc_id``. All blank texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Blank texts never match."""
    return drop_contaminated(
        docs, find_leaks(docs, recipe.read_table(spark, data_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the training mix. Blank texts are dropped."""
    return replicate_rows(recipe.plan_training_mix(docs))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write token files and return one row per input row, including upsampled copies."""
    return recipe.encode(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the tokenized rows.

    Token files are written to ``output``, which must be new or empty. If it is omitted, they only
    last for the lifetime of the application. Each stage's scratch table is released as soon as the
    next one is written.
    """
    if output and list_names(spark, output):
        raise FileExistsError(f"{output} is not empty")
    docs = recipe.read_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in preprocessing_stages:
            with stack.pop_all():
                materialize = stack.enter_context(workspace(spark))
                docs = materialize(stage(spark, docs, data_dir))
        return final_stage(spark, docs, data_dir, output=output)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their manifest"
    )
    args = parser.parse_args(argv)
    tokens_df = run(build_session(), args.data, output=args.output)
    n_documents, n_tokens = tokens_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(
        f"{n_documents} documents and {n_tokens or 0} tokens written to {args.output}"
    )


if __name__ == "__main__":
    main()
