"""Tests for the corpus pipeline. All junk text, toxic terms and credentials are synthetic."""

import pytest

import corpus_pipeline
from hirelake.llm.grouping import checkpoint_rows
from tests.llm.corpus import (
    BENCHMARK,
    LABELS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

TEXT_WITH_SECRET = prose(6, 300) + " password=madeupvalue"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n % 4 != 2), int(n % 4 == 3)) for n in range(100, 260)]
    table(spark, LABELS, labels).write.parquet(str(tmp_path / "labels.parquet"))
    table(spark, BENCHMARK, [(1, prose(5, 20))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    text_generators = [
        prose,
        prose,
        lambda n: prose(n).upper(),
        lambda n: prose(n) + " you dunderhead",
    ]
    texts = {n: text_generators[n % 4](n) for n in range(100, 280)}
    texts |= {
        1: prose(1, 30_000),
        2: prose(1, 29_000),
        3: None,
        4: "",
        5: prose(5),
        6: TEXT_WITH_SECRET,
    }
    records = [*texts.items(), (None, prose(7)), (100, texts[100])]
    docs_df = input_df = with_conflicting_columns(make_documents_df(spark, records))

    remaining_ids = {*texts, None}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_rows(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        rows_by_id = {row["doc_id"]: row for row in rows(docs_df)}
        dropped_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_by_stage == [
        {None, *(n for n in range(100, 280) if n % 4 > 1)},
        {2},
        {5},
        set(),
    ]
    assert docs_df.count() == len(rows_by_id)

    texts[6] = prose(6, 300) + " [REDACTED]"
    assert all(row["text"] == texts[n] for n, row in rows_by_id.items())
    assert (rows_by_id[6]["n_chars"], rows_by_id[3]["n_chars"]) == (len(texts[6]), None)
    packed = rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))
    assert {
        row["doc_id"] for row in packed if row["sequence_id"] is not None
    } == remaining_ids


def test_empty_corpus_passes_through_all_stages(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert rows(packed_df) == [] and "sequence_id" in packed_df.columns
