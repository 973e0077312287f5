import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinstrata.llm.encoding import Encoder
from coinstrata.llm.recipe import TOKENIZER
from coinstrata.llm.token_files import (
    TokenLayout,
    read_tokens,
    tokenizer_file,
    with_checksums,
    write_tokens,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'sa1.é語\U0001f600",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert encoder.encode(pa.array(texts), 7).to_pylist() == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_in_document_order(spark, tmp_path, dictionary, encoding):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, 300) for _ in range(200)),
    ]
    rows = [
        (None, "no id"),
        (0, None),
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
    ]
    layout = TokenLayout(dictionary, row_group_bytes=40_000, page_rows=8, shards=3)
    corpus_df = make_documents(spark, rng.sample(rows, len(rows)))
    write_tokens(corpus_df, str(tmp_path), tokenizer_file(TOKENIZER), layout=layout)

    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    tokens_df = read_tokens(spark, str(tmp_path))
    assert_rows(tokens_df, expected)
    expected_with_checksums = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for *row, ids in expected
    ]
    assert_rows(with_checksums(tokens_df), expected_with_checksums)

    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    stored_ids = [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ]
    assert stored_ids == [doc_id for doc_id, _ in rows]
    assert len(files) == 3 < sum(file.num_row_groups for file in files)
    first_column, *_, last_column = map(files[1].metadata.row_group(0).column, range(5))
    assert (
        "DELTA_BINARY_PACKED" in first_column.encodings
        and encoding in last_column.encodings
    )
    assert first_column.has_column_index and last_column.has_offset_index

    filtered_df = tokens_df.filter("doc_id = 7").select("start")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_input_writes_readable_files(spark, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path), tokenizer_file(TOKENIZER))
    assert with_checksums(read_tokens(spark, str(tmp_path))).collect() == []
