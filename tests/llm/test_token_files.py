"""Test token files against the reference tokenizer, and random access against the full token sequence."""

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from glyphline.llm import queries, tokenizing
from glyphline.llm.addressable_codes import TokenFileReader, encode_file
from glyphline.llm.token_files import (
    read_manifest,
    read_token_documents,
    lookup_tokens,
    write_token_files,
)
from tests.brute_force import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dirty_input, documents, random_text


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    return expected


def encode_tokens(tokens: np.ndarray) -> bytes:
    return b"".join(encode_file(np.array([7]), np.array([len(tokens)]), tokens))


@pytest.mark.parametrize(
    ("n_tokens", "n_symbols"), [(1, 1), (512, 256), (1024, 257), (300_000, 100_000)]
)
def test_random_access_reads_tokens_at_every_code_level(n_tokens, n_symbols):
    rng = np.random.default_rng(0)
    tokens = 3 * rng.permutation(np.arange(n_tokens) % n_symbols)
    reader = TokenFileReader(pa.BufferReader(encode_tokens(tokens)))
    assert reader.tokens().tolist() == tokens.tolist()
    for positions in (np.array([n_tokens - 1, 0]), rng.integers(n_tokens, size=5000)):
        assert reader.take(positions).tolist() == tokens[positions].tolist()
    with pytest.raises(IndexError):
        reader.take(np.array([n_tokens]))


def test_lookup_reads_few_bytes_from_compact_file():
    read_sizes = []

    class CountingReader(pa.BufferReader):
        def read_buffer(self, size):
            read_sizes.append(size)
            return super().read_buffer(size)

    tokens = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000
    content = encode_tokens(tokens)
    reader = TokenFileReader(CountingReader(content))
    rare_position = tokens.argmax()
    assert (
        reader.take(np.array([rare_position])) == tokens[rare_position]
        and sum(read_sizes) < 200
        and len(content) < 1.7 * len(tokens)
    )
    with pytest.raises(ValueError, match="should have"):
        TokenFileReader(pa.BufferReader(content[:-8]))


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_fast_paths_match_tokenizer_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    rng = np.random.default_rng(0)
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert (encoder.by_word and encoder.by_letter) == by_word
    parts = [
        *"aeJÉßÿΣİ7.,!'~😀   \n\x0b\x1c\x85\xa0́̌",
        "the",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(5):
        texts = ["".join(rng.choice(parts, rng.integers(40))) for _ in range(500)]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            list(itertools.chain(*expected)),
            list(map(len, expected)),
        )


def test_edge_case_and_long_texts_round_trip_in_order_across_files(spark, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(50_000, 0),
                *(random_text(seed, seed) for seed in range(40)),
            ],
            -5,
        )
    )
    output_path = f"{tmp_path}/tokens"
    write_token_files(
        make_dirty_input(documents(spark, texts)),
        output_path,
        get_tokenizer_path(),
        1,
        file_tokens=300,
    )
    expected = expected_documents(row for row in texts.items() for _ in range(2))
    assert sorted(read_token_documents(spark, output_path).collect()) == expected
    assert read_manifest(spark, output_path).count() > 8

    sequence = [token for *_, ids in expected for token in ids]
    actual_df = lookup_tokens(
        spark.range(-14, len(sequence) + 20, 7).toDF("position"), output_path
    )
    assert sorted(actual_df.collect()) == list(enumerate(sequence))[::7]


def test_empty_input_writes_no_documents(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", get_tokenizer_path(), 1
    )
    assert read_token_documents(spark, f"{tmp_path}/tokens").collect() == []


def test_tokenized_documents_matches_tokenizer(spark, sample_dir):
    expected = expected_documents(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )
    assert sorted(queries.tokenized_documents(spark, sample_dir).collect()) == [
        row[:-1] for row in expected
    ]
