import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coinstrata.llm.latent import LatentSpace, Passages
from coinstrata.llm.recipe import TOKENIZER
from coinstrata.llm.token_files import read_tokens, tokenizer_file
from coinstrata.operators.reuse import materialize
from coinstrata.sources.folders import is_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
)

BENCHMARK_ITEM = random_text(random.Random(0), 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rng = random.Random(12)
    texts = [random_text(rng, 100) for _ in range(12)]
    rows = [(i, f"Subscribe now\n{text}", None) for i, text in enumerate(texts)]
    rows += [rows[0], (20, replace_random_words(rng, texts[1], 1)), (None, texts[2])]
    rows += [
        (21, f"{random_text(rng, 20_000)} {BENCHMARK_ITEM}"),
        *enumerate(EDGE_CASE_TEXTS, 30),
    ]
    docs, ids = make_documents(spark, rows), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids[name] = [row.doc_id for row in docs.orderBy("doc_id").collect()]

    clean_ids = list(range(12))
    assert ids["quality_rules"] == [None, 0, *clean_ids, 20, 21]
    assert ids["near_duplicates"] == [*clean_ids, 21]
    assert ids["decontamination"] == clean_ids
    assert (sorted(set(ids["source_mix"])), len(ids["source_mix"])) == (clean_ids, 18)
    assert ids["token_output"] == ids["source_mix"]
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    assert all(
        tokenizer.decode(row.token_ids[:-1]) == texts[row.doc_id]
        for row in docs.collect()
    )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, data_dir, monkeypatch
):
    spaces, original_fit = [], LatentSpace.fit

    def record_fit(*args):
        spaces.append(original_fit(*args))
        return spaces[-1]

    monkeypatch.setattr(LatentSpace, "fit", record_fit)
    rare_texts = [f"rare{i}" for i in range(20)]
    docs = make_documents(
        spark, enumerate([BENCHMARK_ITEM, *rare_texts, *["filler"] * 9000])
    )
    clean_df = corpus_pipeline.decontaminate(spark, docs, data_dir)
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == list(
        range(1, 9021)
    )

    (space,) = spaces
    embeddings = space.embed(Passages.cut(pa.array(rare_texts), space.settings))
    assert np.linalg.norm(embeddings, axis=1) == pytest.approx(1, rel=1e-3)


def test_returns_no_tokens_when_all_documents_are_filtered_out(spark, data_dir):
    make_documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokens = corpus_pipeline.run(spark, data_dir)
    assert (tokens.columns, tokens.collect()) == (
        ["doc_id", "start", "n_tokens", "token_ids"],
        [],
    )


def test_run_deletes_intermediate_files_and_never_overwrites_output(
    spark, data_dir, monkeypatch
):
    inputs, exists_by_stage = [], []

    def record_inputs(spark, docs, sf_dir):
        inputs.append(docs.inputFiles()[0])
        exists_by_stage.append([is_file(spark, file) for file in inputs])
        return docs

    stages = [*[("watch", record_inputs)] * 3, corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    make_documents(spark, [(1, "a"), (2, None)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    output = f"{data_dir}/output"
    tokens = corpus_pipeline.run(spark, data_dir, output=output)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, output=output)

    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [is_file(spark, file) for file in inputs] == [True, False, False]
    assert sorted(row[:3] for row in tokens.collect()) == [(1, 0, 2), (2, 2, 1)]
    assert sorted(read_tokens(spark, output).collect()) == sorted(tokens.collect())
