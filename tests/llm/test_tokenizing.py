"""Test that encoding with cached fragments matches the library's token IDs for unsplit texts."""

import json
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import tokenizing
from ledgerwatch.llm.queries import tokenizer_file
from tests.llm.corpus import reference_token_ids, prose

EDGE_CASE_FRAGMENTS = [
    *"abÉßÿ'sΣ1.,! \n\t\r\x1c\x85\xa0  　̸́é…",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join) | st.text()
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_splitting_preserves_token_ids(name):
    encoder = tokenizing.Encoder(tokenizer_file(name), 7)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            reference_token_ids(name, text, 7) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_whitespace_before_text_boundary_or_special_token_is_not_split(name):
    parts = ["a", "é", ".", " ", "\n", "\xa0", "<|endoftext|>"]
    texts = [
        "".join(fragments)
        for size in range(6)
        for fragments in product(parts, repeat=size)
    ]
    encoder = tokenizing.Encoder(tokenizer_file(name), 7)
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    encoder = tokenizing.Encoder(tokenizer_file("byte_bpe_50k.json"), 2)
    for text in map(prose, range(10)):
        assert encode_to_lists(encoder, [text]) == [
            reference_token_ids("byte_bpe_50k.json", text, 2)
        ]


def test_split_sensitive_tokenizer_falls_back_to_unsplit_texts(tmp_path):
    config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    text = "first, second.\nthird"
    assert encode_to_lists(tokenizing.Encoder(path, 2), [text]) == [
        reference_token_ids(str(path), text, 2)
    ]
