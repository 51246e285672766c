import zlib
from statistics import mean

import pytest

from hirelake.llm import queries
from hirelake.llm.language import learn_dictionaries, with_language
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns
from tests.support import collect_column, rows, read_table_rows

ENGLISH = (
    "the children walked through the garden while their mother was reading a letter. "
)
GERMAN = "die kinder gingen durch den garten, während ihre mutter einen brief geschrieben hat. "
TRAINING_RECORDS = [
    (1, ENGLISH, "en"),
    (2, GERMAN, "de"),
    (3, "untold"),
    (4, "12!", "xx"),
    (5, None, "yy"),
]


def predict_languages(spark, dictionaries, *texts) -> list[dict]:
    input_df = with_conflicting_columns(
        make_documents_df(spark, ((None, text) for text in texts))
    )
    return collect_column(with_language(input_df, dictionaries), "language")


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    dictionaries = learn_dictionaries(
        with_conflicting_columns(make_documents_df(spark, TRAINING_RECORDS))
    )
    assert sorted(dictionaries) == ["de", "en"]
    texts = ["WHILE!! THEIR!! MOTHER!! WALKED!!", ENGLISH * 100 + GERMAN * 20_000]
    predictions = predict_languages(spark, dictionaries, *texts, None, "", "1 ² ?")
    assert [pred["code"] for pred in predictions] == ["en", "de", "und", "und", "und"]
    assert [pred["margin"] > 0 for pred in predictions] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_tie_is_undetermined_and_reports_first_language_as_nearest(spark):
    identical = dict.fromkeys(["b", "a"], ENGLISH.encode())
    assert predict_languages(spark, identical, ENGLISH) == [
        {"nearest": "b", "margin": 0, "code": "und"}
    ]
    assert predict_languages(spark, {"a": b" a "}, "x") == [
        {"nearest": "a", "margin": 1, "code": "a"}
    ]


def test_dictionaries_are_bounded_and_ignore_ids_order_and_duplicates(spark):
    records = [(n, prose(n, 100)[:256], "ab"[n % 2]) for n in range(400)]
    dictionaries = learn_dictionaries(
        make_documents_df(spark, records), dictionary_bytes=4096
    )
    assert [len(content) for content in dictionaries.values()] == [4096, 4096]
    reordered = [(None, *record[1:]) for record in records[::-1] + records[:1] * 300]
    assert (
        learn_dictionaries(make_documents_df(spark, reordered), dictionary_bytes=4096)
        == dictionaries
    )
    with pytest.raises(ValueError):
        learn_dictionaries(make_documents_df(spark, records), max_languages=1)


def test_handles_empty_inputs(spark):
    assert learn_dictionaries(make_documents_df(spark, [])) == {}
    assert predict_languages(spark, {}, "text") == [
        {"nearest": "und", "margin": 0, "code": "und"}
    ]
    assert predict_languages(spark, {"a": b"text"}) == []


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = rows(queries.predicted_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]]
            for row in predictions
            if row["held_out"]
        )
        > 0.98
    )
