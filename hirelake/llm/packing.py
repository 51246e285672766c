"""Pack document pieces into as few training sequences as possible.

Spark assigns each piece a row index and builds a length histogram. One packing plan for the whole
corpus is computed from the histogram, and each piece's sequence and offset follow from its index.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from hirelake.llm.grouping import checkpoint_rows, with_prefix_sums
from hirelake.llm.packing_plan import GROUPS, Pattern, plan_sequences
from hirelake.llm.tokens import SEQUENCE_TOKENS

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "size",
            "first_row",
            "end_row",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ),
        pa.int64(),
    )
)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS
) -> DataFrame:
    """Add each piece's zero-based `sequence_id` and its `offset`, packing pieces contiguously.

    `pieces` needs `doc_id`, `piece` and `length`, as produced by `tokenize_pieces`. Duplicate rows
    and rows with a null id are packed normally. If `length` is null or outside 1 to `capacity`,
    both output columns are null. Existing `sequence_id` and `offset` columns are overwritten, and
    other columns are preserved. Pieces of equal length are placed in id order. Empty input
    produces an empty result.
    """
    indexed = with_prefix_sums(pieces, ["length", "doc_id", "piece"], "length")
    indexed = checkpoint_rows(indexed.select("row", "rows_before"))
    length = col("row.length")
    row_index = col("rows_before")
    packable = indexed.filter(length.between(1, capacity))
    length_stats = (
        packable.groupBy(length).agg(F.count("*"), F.min(row_index)).collect()
    )

    plan = plan_sequences(
        {size: count for size, count, _ in length_stats}, capacity, groups
    )
    runs = _assign_placements(
        plan, {size: first_row for size, _, first_row in length_stats}
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(runs), _PLACEMENT_SCHEMA)
    )
    join_condition = (length == col("size")) & row_index.between(
        col("first_row"), col("end_row") - 1
    )

    index_in_run = row_index - col("first_row")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function(
        "div", index_in_run, per_sequence
    )
    offset = col("first_offset") + index_in_run % per_sequence * length
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    joined = indexed.join(broadcast(placements), join_condition, "left")
    return joined.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its binary `ids` and piece `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    assigned = packed.filter(col("sequence_id").isNotNull())
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_placements(
    plan: Sequence[Pattern], first_rows: Mapping[int, int]
) -> Iterator[dict[str, int]]:
    """Assign each run in the plan the next range of row indices for its piece length."""
    next_rows = dict(first_rows)
    first_sequences = accumulate((pattern.sequences for pattern in plan), initial=0)
    for pattern, first_sequence in zip(plan, first_sequences):
        offset = 0
        for length, n_pieces in pattern.runs:
            first_row = next_rows[length]
            next_rows[length] += n_pieces * pattern.sequences
            values = (
                length,
                first_row,
                next_rows[length],
                n_pieces,
                first_sequence,
                offset,
            )
            yield dict(zip(_PLACEMENT_SCHEMA.names, values))
            offset += length * n_pieces
