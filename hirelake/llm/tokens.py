"""Document tokenization and splitting into pieces that fit in a training sequence."""

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hirelake.llm import arrays

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Memory budget for each Python worker's cache of token ids by word.
CACHE_BYTES = 40 << 20

# Each chunk of texts requires one full scan of the word cache.
_CHUNK_BYTES = 2 << 20
_WORDS_PER_CALL = 32
_ALPHANUMERIC = arrays.byte_class((string.ascii_letters + string.digits).encode())
_VISIBLE = arrays.byte_class(range(ord("!"), ord("~") + 1))
_PUNCTUATION = arrays.byte_class(b".,;:!?")
_WHITESPACE = arrays.byte_class(b" \n")
_PIECE = pa.struct(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start` offset, `length` and binary `ids`.

    `eos_token_id` is appended to each document's token ids. Only documents longer than `max_tokens`
    are split, and all pieces except possibly the first are full length. The tokenizer file is read
    on the driver, by default from the directory in `TOKENIZER_DIR`.

    Null or empty text produces only `eos_token_id`. Every row is tokenized, including duplicates
    and rows with a null id. Other columns are ignored. Empty input returns an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    definition = Tokenizer.from_file(path).to_str()
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        SimpleNamespace(
            definition=definition, widths=_token_widths(definition), encoder=None
        )
    )
    eos = np.array(eos_token_id, ID_TYPE).tobytes()

    @arrow_udf(from_arrow_type(pa.list_(_PIECE)))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse the broadcast value across tasks, which also preserves the word cache.
        state = broadcast_state.value
        state.encoder = state.encoder or _Encoder(state.definition, state.widths)
        for texts in batches:
            for rows in arrays.chunks(texts, _CHUNK_BYTES):
                pieces = [
                    _split_into_pieces(ids + eos, max_tokens)
                    for ids in state.encoder.encode(texts[rows])
                ]
                yield pa.array(pieces, pa.list_(_PIECE))

    return documents.select("doc_id", inline(tokenize("text")))


class _Encoder:
    """Tokenizer wrapper that caches ids per word when that matches encoding the full text."""

    def __init__(self, definition: str, widths: np.ndarray | None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.widths = widths
        self.words = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self.widths is None:
            encoded = self._tokenize(texts.fill_null("").to_pylist())
            return [np.array(ids, ID_TYPE).tobytes() for ids in encoded]
        data, bounds = arrays.flatten(texts)
        split_points = arrays.sorted_distinct(
            np.concatenate([bounds, _safe_split_points(data)])
        )
        words = arrays.unflatten(data, split_points).dictionary_encode()
        ids, word_bounds = arrays.flatten(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_bounds = word_bounds[np.searchsorted(split_points, bounds)]
        return [ids[start:end].tobytes() for start, end in pairwise(text_bounds)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding only cache misses."""
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            # Common words are cached early, so evict the newer half.
            n_retained = len(self.words) // 2
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]
        word_idx = pc.index_in(self.words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self.words) + np.arange(len(misses))
            uncached_words = words.take(misses)
            self.words, self.ids = (
                pa.concat_arrays([self.words, uncached_words]),
                pa.concat_arrays([self.ids, self._encode_words(uncached_words)]),
            )
        return self.ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them at safe split points to reduce per-call overhead.

        Token byte widths are used to split the resulting ids back into words.
        """
        data, bounds = arrays.flatten(words)
        starts = bounds[:-1]
        second_bytes = data[np.minimum(starts + 1, bounds[1:] - 1)]
        is_joined = (data[starts] == ord(" ")) & _ALPHANUMERIC[second_bytes]
        is_joined[::_WORDS_PER_CALL] = False
        phrases = arrays.unflatten(data, np.append(starts[~is_joined], len(data)))
        encoded = self._tokenize(phrases.cast(pa.large_string()).to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        id_bounds = np.cumsum(self.widths[ids]).searchsorted(bounds, "right")
        return arrays.unflatten(ids.view(np.uint8), id_bounds * ID_TYPE.itemsize)

    def _tokenize(self, texts: list[str]) -> Iterator[list[int]]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encoded)


def _token_widths(definition: str) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if per-word encoding is unsafe.

    Per-word encoding requires tokens to cover every byte and never cross a safe split point.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            re.search(r"[\s.,;:!?]|^\w", token["content"]) for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    widths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    widths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([widths.get(token_id, 0) for token_id in range(max(widths) + 1)])


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context."""
    is_alnum = _ALPHANUMERIC[data]
    is_split = (
        _VISIBLE[data[:-1]] & _WHITESPACE[data[1:]]
        | is_alnum[:-1] & _PUNCTUATION[data[1:]]
    )
    is_split[:-1] |= (data[1:-1] == ord(" ")) & is_alnum[2:]
    return np.flatnonzero(is_split) + 1


def _split_into_pieces(
    ids: bytes, max_tokens: int
) -> list[tuple[int, int, int, bytes]]:
    width = ID_TYPE.itemsize
    ends = reversed(range(len(ids) // width, 0, -max_tokens))
    return [
        (piece_idx, start, end - start, ids[start * width : end * width])
        for piece_idx, (start, end) in enumerate(pairwise([0, *ends]))
    ]
