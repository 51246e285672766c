"""Tests for marker learning and scoring. All toxic terms are synthetic."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import arrays
from hirelake.llm.markers import LETTERS, Markers, learn_markers, marker_surprisals
from hirelake.schemas import BOOLEAN, TEXT, build_schema
from tests.llm.corpus import table

EXAMPLES_SCHEMA = build_schema(text=TEXT, label=BOOLEAN)


def test_learns_stem_for_inflected_forms_and_whole_word_otherwise(spark):
    positives = [f"the blork{suffix} oaf" for suffix in "abcdefghijklmnopqrst"]
    negatives = ["the loaf oafish"] * 57 + ["the blorky", "", None]
    records = [(text, text in positives) for text in positives + negatives]
    markers = learn_markers(
        table(spark, EXAMPLES_SCHEMA, records), len(records), len(positives)
    )
    assert markers.stems == [b"oaf ", b"blork"]
    assert markers.chances == pytest.approx([0.5 / 173, 1.5 / 173])


def test_number_of_significant_stems_is_not_capped(spark):
    toxic_terms = ["".join(letters) for letters in product("bdgkmpaiu", repeat=4)]
    records = [(" ".join(toxic_terms), True)] * 20 + [("the loaf", False)] * 60
    markers = learn_markers(table(spark, EXAMPLES_SCHEMA, records), len(records), 20)
    assert sorted(markers.stems) == sorted(f"{term} ".encode() for term in toxic_terms)
    (surprisals,) = marker_surprisals(
        arrays.split_words(pa.array(toxic_terms), LETTERS), [markers]
    )
    assert surprisals.sum(axis=1) == pytest.approx(math.log1p(120 / 0.5))


def test_surprisal_increases_with_distinct_forms_and_decreases_with_text_length():
    texts = [
        "Blorka blorka",
        "blorka blorkb",
        "blorka x y z",
        "unblork oafs",
        "oaf",
        "",
        None,
    ]
    words = arrays.split_words(pa.array(texts), LETTERS)
    surprisals, empty_surprisals = marker_surprisals(
        words, [Markers([b"blork", b"oaf "], [0.01, 0.1]), Markers()]
    )
    expected = np.zeros((len(texts), 2))
    expected[:3, 0] = math.log(101), 2 * math.log(51), math.log(26)
    expected[4, 1] = math.log(11)
    assert surprisals == pytest.approx(expected) and empty_surprisals.shape == (
        len(texts),
        0,
    )


@pytest.mark.parametrize("texts", [[], [None], ["", "123"]])
def test_texts_without_words_have_zero_surprisal(texts):
    words = arrays.split_words(pa.array(texts, pa.string()), LETTERS)
    (surprisals,) = marker_surprisals(words, [Markers([b"blork"], [0.01])])
    assert surprisals.tolist() == [[0]] * len(texts)
