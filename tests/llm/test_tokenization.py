"""Tests for the codec against the tokenizers library. Edge-case texts are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm.arrays import flatten
from tallystar.llm.tokenization import ID_TYPE, decode_texts, encode_texts
from tallystar.llm.vocabulary import DEFAULT_FILE, load_codec
from tests.llm.support import assert_conflicting_columns_preserved, make_corpus

TEXT_FRAGMENTS = [
    *"aaeetshrvld''  \n\t\r.=-019é漢😀\x00\x1c\x85\xa0\u2003\u0558",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]


def vocabulary_file(filename=DEFAULT_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=12,
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode(*flatten(encoded)).to_pylist() == texts


def test_encoding_very_long_words_matches_reference(codec, library):
    texts = [
        "a" * 30_001,
        "=" * 5_000,
        " " * 999,
        "漢" * 2_000,
        "".join(Random(14).choices("abcdethin", k=30_000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_bpe_merges_run_only_for_words_with_invalid_candidate_tokens(
    codec, monkeypatch
):
    merge_input_sizes = []
    original_merge = codec._merge_in_lockstep

    def merge_spy(_, word, ids):
        merge_input_sizes.append(len(ids))
        return original_merge(word, ids)

    monkeypatch.setattr(type(codec), "_merge_in_lockstep", merge_spy)
    codec.encode(pa.array(["the quick brown fox"]))
    codec.encode(pa.array(["the quick ereash fox"]))
    assert merge_input_sizes == [0, len(" ereash")]


def test_token_unreachable_by_bpe_merges_is_never_emitted(tmp_path):
    config = json.loads(Path(vocabulary_file()).read_text(encoding="utf-8"))
    byte_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["added_tokens"] = []
    config["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate([*byte_tokens, "bc", "ab", "abc"])
    }
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    path = tmp_path / "made_up.json"
    path.write_text(json.dumps(config))
    expected = reference_token_ids(Tokenizer.from_file(str(path)), ["abc ab"])
    assert load_codec(str(path)).encode(pa.array(["abc ab"])).to_pylist() == expected


def test_decoding_arbitrary_ids_matches_reference(codec, library):
    token_ids = (
        np.random.default_rng(15)
        .choice([*range(400), 50_256, 60_000], (200, 6))
        .astype(ID_TYPE)
    )
    expected = library.decode_batch(token_ids.tolist(), skip_special_tokens=False)
    assert codec.decode(token_ids.ravel(), np.arange(201) * 6).to_pylist() == expected


def test_invalid_utf8_is_encoded_as_replacement_character(codec, library):
    assert codec.encode(
        pa.array([b"a\xff b"]).view(pa.string())
    ).to_pylist() == reference_token_ids(library, ["a\ufffd b"])


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="Unsupported"):
        load_codec(vocabulary_file("word_bpe_49k.json"))


def test_dataframe_with_edge_cases_round_trips(spark, codec, library):
    rows = [(1, None), (2, ""), (None, "it's<|endoftext|> é"), *2 * [(3, "twice")]]
    rows += [(4, "many words " * 250_000), (5, " ")]
    decoded_df = decode_texts(
        encode_texts(make_corpus(spark, rows), codec).withColumnRenamed(
            "text", "given"
        ),
        codec,
    )
    decoded_rows = decoded_df.collect()
    token_ids = [np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in decoded_rows]
    assert token_ids == reference_token_ids(
        library, [row.given for row in decoded_rows]
    ) and len(decoded_rows) == len(rows)
    assert all(
        row.text == (row.given or "") and row.n_tokens == len(ids)
        for row, ids in zip(decoded_rows, token_ids)
    )
    assert_conflicting_columns_preserved(decoded_df)
    assert (
        decode_texts(encode_texts(make_corpus(spark, []), codec), codec).collect() == []
    )
