"""Tests that the encoder's word cache never affects the token IDs it returns."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelake.llm import tokens

FRAGMENTS = [
    *(
        "the",
        "The",
        "qu",
        "1",
        "2048",
        "é",
        "ß",
        "語",
        "🙂",
        "'s",
        "'ll",
        "'",
        "<|endoftext|>",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\0",
        ".",
        ", ",
        "?!",
        "-",
    ),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    )


@pytest.fixture
def encoder(tokenizer):
    tokenizer_json = tokenizer.to_str()
    return tokens._Encoder(tokenizer_json, tokens._token_widths(tokenizer_json))


@pytest.mark.parametrize("cache_bytes", [0, 20_000, tokens.CACHE_BYTES])
def test_token_ids_match_tokenizer_for_any_cache_size(
    tokenizer, encoder, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache_bytes)
    rng = random.Random(cache_bytes)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1000)
    ]
    for texts in [
        [None, ""],
        [" "],
        *(random_texts[offset::20] for offset in range(20)),
        [],
        random_texts,
    ]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode(pa.array(texts, pa.string()))
        assert [
            np.frombuffer(ids, tokens.ID_TYPE).tolist() for ids in actual
        ] == expected


def test_full_cache_stays_bounded_and_retains_earliest_words(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 10_000)
    for batch in range(100):
        encoder.encode(pa.array([f"w{batch}x{i}" for i in range(20)]))
        assert encoder.words.nbytes + encoder.ids.nbytes < 11_000
    assert encoder.words[0].as_py() == b"w0x0"
