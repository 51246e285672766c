import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.packing import assemble_sequences, pack_pieces
from hirelake.llm.packing_plan import best_fit_decreasing, linear_groups, plan_sequences
from hirelake.llm.tokens import ID_TYPE, TOKENIZER_FILE, tokenize_pieces
from hirelake.schemas import INT, LONG, build_schema
from tests.llm.corpus import make_documents_df, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_column, rows, read_table_rows

PIECES_SCHEMA = build_schema(doc_id=LONG, piece=INT, length=LONG)


def tokenizer_path(tokenizer_file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)


def expected_pieces(records, tokenizer_file: str = TOKENIZER_FILE) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for index, (start, token_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            metadata = {
                "doc_id": doc_id,
                "piece": index,
                "start": start,
                "length": len(token_ids),
            }
            pieces.append(metadata | {"ids": token_ids.tobytes()})
    return pieces


def count_sequences(packed: list[dict], capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and fits within `capacity`."""
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def count_planned_sequences(plan) -> int:
    return sum(pattern.sequences for pattern in plan)


@pytest.mark.parametrize("seed", range(20))
def test_plan_includes_every_piece_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    max_count = rng.choice([1, 9, 10**11])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.randrange(90))
    }
    planned_counts = Counter()
    for pattern in plan_sequences(histogram, capacity, groups=rng.choice([1, 5, 40])):
        assert (
            0
            <= pattern.free
            == capacity - sum(size * n for size, n in pattern.runs)
            < capacity
        )
        for length, piece_count in pattern.runs:
            planned_counts[length] += piece_count * pattern.sequences
    assert planned_counts == histogram


def test_groups_have_equal_cardinality():
    assert linear_groups({9: 1, 8: 4, 5: 3}, 3) == [{9: 1, 8: 2}, {8: 2, 5: 1}, {5: 2}]


def test_plan_uses_fewer_sequences_when_best_fit_is_suboptimal():
    histogram = {40: 600, 30: 1200}
    assert count_planned_sequences(best_fit_decreasing([], histogram, 100)) == 700
    assert count_planned_sequences(plan_sequences(histogram, 100, groups=6)) == 600


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(4)
    fragments = [
        *"ab1.,'!<é漢🚀 \n\t\u00a0\u2003\0",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    texts = [None, "", " a" * 2047, " a" * 2048, prose(1, 20_000), "=" * 5000]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    records = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result_df = tokenize_pieces(
        with_conflicting_columns(make_documents_df(spark, records)),
        tokenizer_path(name),
    )
    assert_same_rows(result_df, expected_pieces(records, name))


def test_ties_and_duplicates_get_distinct_positions_and_invalid_lengths_are_unassigned(
    spark,
):
    records = (
        [(None, 0, 3)] * 50 + [(n, 0, 7) for n in range(50)] + [(1, 1, 10), (1, 2, 1)]
    )
    input_df = with_conflicting_columns(
        table(spark, PIECES_SCHEMA, [*records, (2, 1, 11), (2, 2, 0), (2, 3)])
    )
    packed = rows(pack_pieces(input_df, capacity=10))
    assert {row["length"] for row in packed if row["sequence_id"] is None} == {
        11,
        0,
        None,
    }
    assigned = [row for row in packed if row["sequence_id"] is not None]
    assert (len(assigned), count_sequences(assigned, 10)) == (len(records), 52)


def test_assembled_sequences_decode_to_original_documents(spark):
    texts = [prose(n, 3 + n) for n in range(12)]
    packed_df = pack_pieces(
        tokenize_pieces(make_documents_df(spark, enumerate(texts))), capacity=100
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    decoded = {}
    for row in rows(assemble_sequences(packed_df)):
        pieces = np.split(np.frombuffer(row["ids"], ID_TYPE), row["offsets"][1:])
        decoded |= {
            n: tokenizer.decode(ids[:-1].tolist())
            for n, ids in zip(row["doc_ids"], pieces)
        }
    assert decoded == dict(enumerate(texts))


def test_empty_input_has_no_pieces(spark):
    assert (
        collect_column(
            queries.packing_manifest(make_documents_df(spark, [])), "sequence_id"
        )
        == []
    )


def test_sample_packing_is_within_one_percent_of_lower_bound(spark, sample_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = expected_pieces(records)
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lower_bound = sum(piece["length"] for piece in expected) / 2048
    assert count_sequences(rows(packed_df), 2048) < 1.01 * lower_bound
