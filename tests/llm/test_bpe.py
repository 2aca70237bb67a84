"""Tests for merge-replay BPE encoding, using tiktoken as the reference."""

import struct
import unicodedata
from hashlib import sha256
from random import Random

import pytest
import tiktoken

from lotbook.llm import jobs
from lotbook.llm.bpe import (
    SPLIT_PATTERN,
    build_vocabulary,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, stored

BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def edge_case_texts() -> list[str]:
    """Return texts covering runs with overlapping merges, all whitespace types, contractions and rare characters."""
    rng = Random(0)
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cs", "Cn")
    ]
    whitespace = [character for character in characters if character.isspace()]
    fragments = [
        *whitespace,
        " ",
        " ",
        "\n",
        "'s",
        "'LL",
        "'",
        "a",
        "ab",
        "the",
        "0",
        "½",
        ".",
        "=",
        "é",
        "🙂",
        "<|endoftext|>",
    ]
    return [
        *(
            unit * repeats
            for unit in ("a", "ab", "0", " ", "\n", "-", "é", "ha")
            for repeats in (*range(1, 40), 1001)
        ),
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
        "".join(
            f"a{character}1 {character}\n\n{character}" for character in characters
        ),
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    docs = [*enumerate(edge_case_texts()), *EDGE_CASE_DOCS]
    rows = decode_ids(
        encode_texts(create_documents_df(spark, docs), vocabulary), vocabulary
    ).collect()
    encode = build_tiktoken_encoder(vocabulary)
    assert len(rows) == len(docs)
    assert not [
        row.doc_id
        for row in rows
        if row.ids != encode(row.text or "") or row.n_tokens != len(row.ids)
    ]
    assert all(row.decoded == (row.text or "").encode() for row in rows)


@pytest.mark.parametrize("odd", [False, True])
def test_job_returns_token_id_and_text_digests(
    spark, sample_dir, tmp_path, vocabulary, odd
):
    data_dir = stored(spark, tmp_path, EDGE_CASE_DOCS) if odd else sample_dir
    encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for doc in jobs.read_documents(spark, data_dir).fillna("").collect():
        ids = encode(doc.text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert_rows(jobs.token_round_trip(spark, data_dir), expected)


def test_piece_in_vocabulary_is_encoded_without_merges(spark):
    small_vocabulary = build_vocabulary([*BYTES, b"ab", b"xyz"])
    encoded_df = encode_texts(
        create_documents_df(spark, [(1, "xyz"), (2, "abxyz")]), small_vocabulary
    )
    assert_rows(encoded_df.select("doc_id", "ids"), [(1, [257]), (2, [256, *b"xyz"])])


def test_rejects_vocabulary_with_missing_bytes_or_invalid_merge_order(spark):
    with pytest.raises(ValueError, match="every byte"):
        build_vocabulary(BYTES[1:])
    with pytest.raises(Exception, match="merge order"):
        encode_texts(
            create_documents_df(spark, [(1, "abcd")]),
            build_vocabulary([*BYTES, b"abc", b"ab"]),
        ).collect()


def test_handles_nulls_and_empty_input(spark, vocabulary):
    ids_df = spark.createDataFrame([(None,), ([],), ([None, 64],)], "ids array<int>")
    assert_rows(
        decode_ids(ids_df, vocabulary).select("decoded"), [(b"",), (b"",), (b"a",)]
    )
    assert_rows(
        encode_texts(create_documents_df(spark, [(1, None)]), vocabulary).select("ids"),
        [([],)],
    )
    assert encode_texts(create_documents_df(spark, []), vocabulary).collect() == []
