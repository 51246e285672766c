"""Hash-based surrogate keys that need no counter or coordination between tasks or runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, xxhash64

from hirelake.sources.scratch import materialize

# Takes a DataFrame of candidate `id`s and returns one containing at least those already in use.
ExistingIdLookup = Callable[[DataFrame], DataFrame]

_MAX_ATTEMPTS = 16


def hashed_key(parts: Sequence[Column | str], attempt: int = 0) -> Column:
    """Hash a natural key to 64 bits. Null flags are included because Spark's hash skips nulls."""
    return xxhash64(*parts, *map(isnull, parts), lit(attempt))


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    taken: ExistingIdLookup | None = None,
) -> DataFrame:
    """Assign each row a unique surrogate key that is not among the ids returned by `taken`.

    The surrogate key is a hash of the natural key, which must be unique. A few collisions are
    expected among billions of keys, so colliding rows are detected and rehashed.
    """
    keyed = df.withColumn(name, hashed_key(natural_key))
    for attempt in range(1, _MAX_ATTEMPTS):
        ids = keyed.select(name)
        if taken is not None:
            existing_ids = taken(ids.toDF("id")).select(col("id").alias(name))
            ids = ids.union(existing_ids.join(ids, name, "left_semi"))
        collisions = (
            ids.groupBy(name).agg(count("*").alias("_claims")).filter("_claims > 1")
        )
        if collisions.isEmpty():
            return keyed
        rehashed_id = when(col("_claims").isNotNull(), hashed_key(natural_key, attempt))
        flagged = keyed.join(collisions, name, "left")
        keyed = materialize(
            flagged.select(*df.columns, coalesce(rehashed_id, name).alias(name))
        )
    raise ValueError(f"The rows repeat their natural key {tuple(natural_key)}")
