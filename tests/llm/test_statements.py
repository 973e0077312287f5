"""Check that queries expressible in SQL match their reference SQL."""

import random

import pytest

from coinstrata.llm import queries
from coinstrata.specs import spec_sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    lines = [random_text(rng, rng.choice([2, 9, 30])) for _ in range(12)] + [
        "",
        " ",
        "Été 1",
    ]
    formatters = [str, str.upper, " {}\r".format, "{} 42".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(lines, k=n_lines)
        )
        + f"\n{random_text(rng, rng.choice([0, 15, 60]))}"
        for n_lines in rng.choices(range(9), k=120)
    ]
    texts += [
        replace_random_words(rng, text, 1) for text in texts[:30]
    ] + EDGE_CASE_TEXTS * 2
    rows = [(i - 5, text, rng.choice(["a", None])) for i, text in enumerate(texts)]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "sample_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.frequent_line_removal,
        queries.repeated_passage_removal,
    ],
)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), spec_sql(query.__name__), data_dir)
