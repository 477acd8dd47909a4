"""Tests for tokenization, variable-length integer encoding and token file round trips."""

import json
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm import jobs, tokenizing
from shelfcast.llm.token_blocks import decode_values, encode_values, read_blocks
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import Encoder
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents
from tests.support import SimulatedJobFailure, stop_before_commit

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'sSaΣ1.,!ªµßÉé́  　\x85\x1c日😀",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@cache
def plain_and_remembering(path):
    return Tokenizer.from_file(str(path)), Encoder(Tokenizer.from_file(str(path)))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode(encoder, texts):
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return plain_and_remembering(tokenizer_dir / jobs.TOKENIZER)[0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(tokenizer_dir, name, texts):
    reference_tokenizer, encoder = plain_and_remembering(tokenizer_dir / name)
    assert encoder.reuses_words
    assert encode(encoder, texts) == [
        encode_text(reference_tokenizer, text) for text in texts
    ]


def test_context_dependent_tokenizer_bypasses_word_cache(tokenizer_dir):
    prefix_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(prefix_tokenizer)
    assert not encoder.reuses_words
    assert encode(encoder, ["a\nb", ""]) == [encode_text(prefix_tokenizer, "a\nb"), []]


def test_word_cache_is_cleared_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    encoder = Encoder(tokenizer)
    for text in (corpus.generate_text(seed, 80) for seed in range(5)):
        assert encode(encoder, [text]) == [encode_text(tokenizer, text)]
        assert len(encoder._remembered) <= 100


def test_control_and_data_byte_layout():
    control, data = encode_values(np.array([7, 0x0100, 0x030201, 0xFFFFFFFF, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "07 00 01 01 02 03 ff ff ff ff ff 00 00 00"


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_encode_decode_round_trip(values):
    control, data = encode_values(np.array(values, np.uint32))
    assert decode_values(control, data, len(values)).tolist() == values


def test_job_inventory_matches_tokenizer_output(spark, small_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        corpus.read_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode_text(tokenizer, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(jobs.token_files(spark, small_dir)) == to_multiset(expected)


def test_edge_cases_round_trip_in_order_through_rank_encoded_files(
    spark, tmp_path, tokenizer
):
    rows = corpus.make_edge_case_documents()
    df = corpus.with_conflicting_columns(documents(spark, rows))
    write_token_files(df, str(tmp_path), jobs.TOKENIZER, end_id=70_000, file_bytes=1)
    result = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    assert to_multiset(actual) == to_multiset(
        (row[0], *encode_text(tokenizer, row[1]), 70_000) for row in rows
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result])[:-1],
    ]

    files = sorted(tmp_path.rglob("*.svb"))
    blocks = [
        block for file in files for block in read_blocks(memoryview(file.read_bytes()))
    ]
    ranks = np.concatenate([block.values for block in blocks])
    id_of_rank = np.array(
        json.loads((tmp_path / "dataset.json").read_text())["id_of_rank"]
    )
    assert id_of_rank[ranks].tolist() == [token for row in actual for token in row[1:]]
    assert (np.diff(np.bincount(ranks)) <= 0).all()
    assert sum(file.stat().st_size for file in files) < 1.5 * len(ranks)

    # Simulate corruption: a modified byte, truncation and an unexpected extra file.
    content = files[0].read_bytes()
    for corrupted in (content[:-1] + b"\xff", content[:-1], content[:10]):
        with pytest.raises(ValueError, match="token block"):
            list(read_blocks(memoryview(corrupted)))
    files[0].with_name("stray.svb").write_bytes(content)
    with pytest.raises(FileNotFoundError, match="should have"):
        read_token_files(spark, str(tmp_path))


def test_dataset_write_is_atomic_and_never_overwrites(spark, tmp_path):
    output_dir = str(tmp_path / "with space")

    def write_dataset(rows):
        write_token_files(documents(spark, rows), output_dir, jobs.TOKENIZER, end_id=1)

    with stop_before_commit("dataset.json"), pytest.raises(SimulatedJobFailure):
        write_dataset([(1, "lost")])
    with pytest.raises(FileNotFoundError, match="no complete"):
        read_token_files(spark, output_dir)
    write_dataset([(2, None)])
    with pytest.raises(FileExistsError):
        write_dataset([(3, "other")])
    assert read_token_files(spark, output_dir).collect() == [(2, 0, 1, b"\x01\0\0\0")]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), jobs.TOKENIZER, end_id=1)
    assert jobs.token_inventory(spark, str(tmp_path)).collect() == []
