import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinstrata.llm.fitting import dealt_into_parts
from coinstrata.llm.ftrl import Instances, TrainingSettings, fit, sigmoid
from coinstrata.llm.quality_classifier import QUALITY_TRAINING, QualityClassifier
from coinstrata.llm.queries import quality_scores, toxicity_scores
from coinstrata.llm.recipe import read_table
from coinstrata.llm.toxicity import TOXICITY_TRAINING, ToxicityModel
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.92)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, accuracy
):
    scores = query(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    is_correct = F.col("predicted") == F.col(label)
    joined = scores.join(labels, "doc_id")
    assert (
        joined.filter("held_out").agg(F.avg(is_correct.cast("int"))).first()[0]
        >= accuracy
    )

    flipped = F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    joined.select("doc_id", flipped.alias(label)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    texts = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(query(spark, str(tmp_path)), scores)


def test_learns_word_order_across_partitions_and_scores_edge_cases(spark):
    rng = random.Random(8)
    phrases = ["down up", "up down"]
    rows = [
        (i, " ".join(f"{phrases[i % 2]} {random_text(rng, 1)}" for _ in range(8)))
        for i in range(400)
    ]
    labels = [(i, i % 2) for i in range(300)] + [(0, 0), (1, None), (None, 1), (999, 1)]
    corpus = make_documents(
        spark, [*rows, rows[0], *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    settings = replace(QUALITY_TRAINING, part_bytes=12_000)
    model = QualityClassifier.train(
        corpus, spark.createDataFrame(labels, LABEL_SCHEMA), settings
    )
    scores = model.score(corpus).collect()
    assert len(scores) == corpus.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == doc_id % 2 for doc_id, score in scores if doc_id is not None
    )


def test_locates_toxic_sentences_using_only_document_labels(spark):
    # "Grobnak" is a made-up placeholder for a toxic word.
    rng = random.Random(9)
    rows = []
    for doc_id in range(300):
        sentences = [random_text(rng, 6) for _ in range(6)]
        if doc_id % 3 == 0:
            sentences[rng.randrange(6)] += " grobnak"
        rows.append((doc_id, ". ".join(sentences)))
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(301)], LABEL_SCHEMA
    )
    settings = replace(TOXICITY_TRAINING, part_bytes=40_000)
    model = ToxicityModel.train(
        make_documents(spark, [*rows, (300, None)]), labels, settings
    )

    long_text = ". ".join(random_text(rng, 12) for _ in range(1000))
    texts = [
        "Ñoño ää!\nWhat a GROBNAK? Kalo mine.",
        long_text,
        f"{long_text}. Grobnaks",
        *EDGE_CASE_TEXTS,
    ]
    results = sorted(model.score(make_documents(spark, enumerate(texts))).collect())
    spans = [
        [text[s.start : s.end] for s in row.offending]
        for text, row in zip(texts, results)
    ]
    assert spans == [
        ["What a GROBNAK? "],
        [],
        ["Grobnaks"],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert [row.doc_id for row in results if row.score >= 0.7] == [0, 2]
    assert results[3].score == results[4].score == 0


def test_counts_repeated_words_once_per_sentence(spark):
    model = ToxicityModel(np.full(2**10, 0.1, np.float32))
    texts = ["kalo mine", "Kalo mine " * 1000, "kalo mine. kalo mine"]
    results = sorted(model.score(make_documents(spark, enumerate(texts))).collect())
    base_score, repeated_words_score, two_sentence_score = (
        row.score for row in results
    )
    assert repeated_words_score == base_score < 0.01
    assert two_sentence_score == pytest.approx(1 - (1 - base_score) ** 2)


def test_training_data_is_deduplicated_by_doc_id(spark):
    corpus = make_documents(spark, [(i % 30, f"text {i}") for i in range(90)])
    labels = corpus.select("doc_id", F.lit(1).alias("label"))
    one_text_per_id = [int(max(str(i), str(i + 30), str(i + 60))) for i in range(30)]

    def count_texts(partition, broadcast_value):
        numbers = [int(text.split()[1]) for text in partition["text"].to_pylist()]
        return np.bincount(numbers, minlength=len(broadcast_value))

    with dealt_into_parts(corpus, labels, part_bytes=7) as partitions:
        counts = partitions.sum(count_texts, np.zeros(90))
    assert counts.tolist() == np.bincount(one_text_per_id, minlength=90).tolist()


@pytest.mark.parametrize("n_labelled", [100, 25_000])
def test_fit_uses_all_labelled_documents_regardless_of_partitioning(spark, n_labelled):
    def one_hot_encode(texts, feature_bits):
        indices = np.arange(len(texts))
        return Instances(
            indices, texts.cast("int32").to_numpy(), np.ones(len(texts)), indices
        )

    def log_loss_gradient(instances, margins, labels):
        return sigmoid(margins) - labels

    corpus = spark.range(30_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(n_labelled).selectExpr("int(id) AS doc_id", "id % 2 AS label")
    settings = TrainingSettings(
        alpha=1.0, beta=1.0, l1=0.0, feature_bits=15, part_bytes=10_000
    )
    weights = fit(corpus, labels, one_hot_encode, [log_loss_gradient], settings)
    assert np.count_nonzero(weights) == n_labelled
    assert np.array_equal(
        np.sign(weights[:n_labelled]), np.arange(n_labelled) % 2 * 2 - 1
    )
    assert np.array_equal(
        fit(
            corpus.repartition(3), labels, one_hot_encode, [log_loss_gradient], settings
        ),
        weights,
    )


@pytest.mark.parametrize(("n_labelled", "n_parts"), [(10, 1), (3000, 6)])
def test_partitions_are_not_split_by_batching_or_skewed_by_duplicates(
    spark, n_labelled, n_parts
):
    corpus = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('same ', 2000) AS text"
    )
    labels = spark.range(n_labelled).selectExpr("id AS doc_id", "1 AS label")

    def get_partition_stats(partition, broadcast_value):
        return np.array([1, len(partition), len(partition) > 2 * n_labelled / n_parts])

    with dealt_into_parts(corpus, labels, part_bytes=5 * 2**20) as partitions:
        assert partitions.count == n_parts
        assert partitions.sum(get_partition_stats, np.zeros(3)).tolist() == [
            n_parts,
            n_labelled,
            0,
        ]


def test_models_handle_empty_training_data(spark):
    empty_docs = make_documents(spark, [])
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    quality = QualityClassifier.train(empty_docs, empty_labels)
    toxicity = ToxicityModel.train(empty_docs, empty_labels)
    assert (
        quality.score(empty_docs).collect()
        == toxicity.score(empty_docs).collect()
        == []
    )
    assert_rows(quality.score(make_documents(spark, [(1, None)])), [(1, 0.5)])
    assert_rows(toxicity.score(make_documents(spark, [(1, None)])), [(1, 0.0, [])])
