"""Compression-based language identification.

Each language is modeled as a Zstandard raw-content dictionary of concatenated sample passages.
A text compresses best with the dictionary that shares its vocabulary.
"""

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_type

from hirelake.llm.grouping import uniform

UNDETERMINED = "und"
DICTIONARY_BYTES = 256 << 10
MAX_LANGUAGES = 512
MIN_MARGIN = 0.02
COMPRESSION_LEVEL = 6

_PASSAGE_BYTES = 256
# Texts are compressed block by block; otherwise a long text would serve as its own dictionary.
_BLOCK_BYTES = 2048
# Without compressible padding, very short blocks are stored raw regardless of dictionary matches.
_PADDING = bytes(32)
_NON_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREDICTION_TYPE = pa.struct(
    [("nearest", pa.string()), ("margin", pa.float64()), ("code", pa.string())]
)


def learn_dictionaries(
    labeled_df: DataFrame,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary of at most `dictionary_bytes` per `lang`, most common language first.

    Passages are sampled from the full texts by content hash, so duplicates count once and row order
    has no effect. Rows with no language label or no letters are ignored. To bound the model size,
    raises ValueError if there are more than `max_languages` languages.
    """
    data = col("data")
    starts = sequence(lit(1), octet_length(data), lit(_PASSAGE_BYTES))
    passages_df = (
        labeled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", col("text").cast("binary").alias("data"))
        .withColumn("start", explode(starts))
        .select("lang", data.substr(col("start"), lit(_PASSAGE_BYTES)).alias("passage"))
    )
    approx_distinct_bytes = approx_count_distinct("passage") * avg(
        octet_length("passage")
    )
    size_rows = (
        passages_df.groupBy("lang")
        .agg(approx_distinct_bytes)
        .limit(max_languages + 1)
        .collect()
    )
    if len(size_rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    if not size_rows:
        return {}

    # Oversample by 2x because removing non-letters shortens the passages.
    sample_bytes = 2 * dictionary_bytes
    sampling_rates = create_map(
        *(lit(x) for lang, size in size_rows for x in (lang, sample_bytes / size))
    )
    sample_df = (
        passages_df.withColumn("turn", uniform("passage") / sampling_rates[col("lang")])
        .where(col("turn") < 1)
        .distinct()
        .orderBy("turn", "lang", "passage")
        .limit(len(size_rows) * dictionary_bytes // 8)
    )
    passages_by_lang = {}
    for lang, passage, _ in sample_df.collect():
        passages_by_lang.setdefault(lang, []).append(
            _normalize_text(passage.decode(errors="ignore"))
        )
    size_by_lang = dict(size_rows)
    ranked_langs = sorted(
        passages_by_lang, key=lambda lang: (-size_by_lang[lang], lang)
    )
    return {
        lang: b"".join(passages_by_lang[lang])[:dictionary_bytes]
        for lang in ranked_langs
    }


def with_language(
    documents_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add a `language` struct predicted solely from each row's full `text`.

    - `nearest`: the language with the smallest compressed size; ties follow `dictionaries` order.
    - `margin`: the fraction of bytes saved relative to the runner-up, or 1 if there is none.
    - `code`: `nearest`, or `und` if the margin is below `min_margin`.

    The result is `und` with a margin of 0 if the text is null or has no letters, or if there are no
    dictionaries. All rows are preserved, and an existing `language` column is replaced. Texts are
    never truncated, and empty input gives an empty result.
    """
    broadcast_dicts = documents_df.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            predictions = (
                _nearest_language(text.as_py() or "", compressors) for text in texts
            )
            yield pa.array(
                [
                    (lang, margin, lang if margin >= min_margin else UNDETERMINED)
                    for lang, margin in predictions
                ],
                _PREDICTION_TYPE,
            )

    return documents_df.withColumn("language", identify_language("text"))


def _normalize_text(text: str) -> bytes:
    """Return lowercase, space-delimited words so case and ASCII symbols do not affect scoring."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Omit optional frame header fields, since their overhead would shrink the margin.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _nearest_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = _normalize_text(text)
    blocks = [
        data[i : i + _BLOCK_BYTES] + _PADDING for i in range(0, len(data), _BLOCK_BYTES)
    ]
    compressed_sizes = {
        lang: sum(len(compressor.compress(block)) for block in blocks)
        for lang, compressor in compressors.items()
    }
    best, *others = sorted(compressed_sizes, key=compressed_sizes.get)
    return best, (
        1 - compressed_sizes[best] / compressed_sizes[others[0]] if others else 1.0
    )
