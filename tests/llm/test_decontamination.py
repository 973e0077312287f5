import random

import numpy as np
import pyarrow as pa
import pytest

from coinstrata.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from coinstrata.llm.latent import LatentSettings, LatentSpace, Passages
from coinstrata.llm.queries import benchmark_contamination
from coinstrata.llm.subsequence import lcs_length
from tests.compare import assert_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
)

SMALL_SETTINGS = LatentSettings(term_bits=12, rank=48, part_bytes=20_000)
ITEM_SCHEMA = "item_id long, text string, solution string"


def test_distinguishes_copies_paraphrases_and_excerpts_from_clean_text(spark):
    rng = random.Random(5)
    question = random_text(rng, 40)
    essay = random_text(rng, 300)
    paraphrase = " ".join(
        w if i % 3 else "other" for i, w in enumerate(question.split())
    )
    injected = {
        1: question.upper().replace(" ", ",\n"),
        2: f"{paraphrase} “Forty Two”",
        3: paraphrase,
        4: " ".join(essay.split()[100:160]),
        5: " ".join(sorted(question.split())),
    }
    rows = [
        (doc_id, f"{random_text(rng, 77)} {text} {random_text(rng, 9)}")
        for doc_id, text in injected.items()
    ]
    rows += [
        (None, f"{random_text(rng, 30_000)} {question}"),
        rows[0],
        (1, "a clean namesake"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 10)
    items = [
        (7, question, "forty two"),
        (8, essay, None),
        (9, None, None),
        (None, "one", ""),
    ]
    corpus = make_documents(spark, rows)
    benchmark = spark.createDataFrame(items * 2, ITEM_SCHEMA)

    leaks = find_leaks(
        corpus, benchmark, LeakSettings(space=SMALL_SETTINGS), answer="solution"
    )
    assert_rows(
        flag_contaminated(corpus, leaks)
        .filter("contaminated")
        .select("doc_id", "item_id", "kind"),
        [
            *[(1, 7, "copy")] * 2,
            (2, 7, "paraphrase"),
            (4, 8, "excerpt"),
            (None, 7, "copy"),
        ],
    )
    clean_rows = [row for row in rows if row[0] in (3, 5)] + rows[7:]
    assert_rows(drop_contaminated(corpus, leaks), make_documents(spark, clean_rows))


def test_items_without_answers_match_excerpts_and_paraphrases_but_not_common_words(
    spark,
):
    rng = random.Random(13)
    common = "what is the sum of all that are in".split()
    rare = random_text(rng, 7).split()
    words = random_text(rng, 40).split()
    injected = {
        1: words[5:18],
        2: words[5:17],
        3: [word if i % 4 < 3 else "other" for i, word in enumerate(words)],
        4: [word if i % 3 == 0 else "other" for i, word in enumerate(words)],
        **dict.fromkeys(range(5, 40), common),
    }
    rows = [
        (doc_id, " ".join([random_text(rng, 9), *text, "end"]))
        for doc_id, text in injected.items()
    ]
    items = [(7, " ".join(words), None), (8, " ".join(common + rare), None)]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks = find_leaks(
        make_documents(spark, rows), benchmark, LeakSettings(space=SMALL_SETTINGS)
    )
    assert_rows(
        leaks.select("doc_id", "item_id", "kind", "answer_found"),
        [(1, 7, "excerpt", False), (3, 7, "paraphrase", False)],
    )


def test_recall_against_brute_force_with_more_items_than_dimensions(spark):
    rng = random.Random(6)
    items = [random_text(rng, rng.randint(12, 60)) for _ in range(200)]
    texts = [
        f"{random_text(rng, rng.randint(0, 60))} {replace_random_words(rng, item, 2)} {random_text(rng, 30)}"
        for item in items
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if lcs_length(text.split(), item.split()) >= 0.8 * len(item.split())
    }
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    settings = LeakSettings(space=SMALL_SETTINGS, block_bytes=40_000)
    leaks = find_leaks(make_documents(spark, enumerate(texts)), benchmark, settings)
    actual = set(map(tuple, leaks.select("doc_id", "item_id").collect()))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) >= 190


def test_randomised_svd_matches_exact_singular_values(spark):
    rng = random.Random(7)
    topics = [random_text(rng, 12).split() for _ in range(6)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=30)) for _ in range(120)]
    settings = LatentSettings(term_bits=9, rank=6, passes=3, part_bytes=9000)
    space = LatentSpace.fit(
        make_documents(spark, []), make_documents(spark, enumerate(texts)), settings
    )

    matrix = Passages.cut(pa.array(texts), settings).times(np.diag(space.idf))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    embeddings = space.embed(Passages.cut(pa.array(texts), settings))
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(embeddings, axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark):
    rare_texts = [f"rare{i}" for i in range(30)]
    texts = ["filler"] * 12_000 + rare_texts
    rows = [*enumerate(texts), (None, "nameless"), (0, "another"), (1, None)]
    settings = LatentSettings(term_bits=12, rank=48, part_bytes=20_000)
    space = LatentSpace.fit(
        make_documents(spark, rows), make_documents(spark, [(1, "query")]), settings
    )

    embeddings = space.embed(
        Passages.cut(pa.array([*rare_texts, "nameless", "another"]), settings)
    )
    assert np.linalg.norm(embeddings, axis=1) == pytest.approx(1, rel=1e-3)


def test_gram_product_of_packed_terms_matches_dense_computation():
    rng = random.Random(8)
    settings = LatentSettings(term_bits=8)
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 700,
        *(random_text(rng, n_words) for n_words in (16, 33, 900)),
    ]
    passages = Passages.cut(pa.array(texts), settings)
    counts = np.array(
        [np.bincount(terms, minlength=257) for terms in passages.terms(slice(None))]
    )
    np_rng = np.random.default_rng(8)
    weights = np_rng.random(len(counts))
    matrix = np_rng.random((257, 5), np.float32)
    counts[:, -1] = matrix[-1] = 0

    total = np.zeros_like(matrix)
    Passages.unpack(passages.pack(settings), settings).add_gram_product(
        total, weights, matrix
    )
    assert total == pytest.approx(counts.T * weights @ counts @ matrix, rel=1e-4)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    expected_sql = (
        "SELECT doc_id, bool_or(contains(lower(d.text), lower(b.text))) "
        "FROM documents d, benchmark b GROUP BY doc_id"
    )
    flags = benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_rows(flags, run_sql(expected_sql, sample_dir)[1])


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_empty_benchmark_drops_no_documents(spark, rows):
    corpus = make_documents(spark, rows)
    leaks = find_leaks(
        corpus,
        spark.createDataFrame([], ITEM_SCHEMA),
        LeakSettings(space=SMALL_SETTINGS),
    )
    assert_rows(drop_contaminated(corpus, leaks), corpus)
