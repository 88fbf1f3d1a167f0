"""Joins and lookups for skewed join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, unique_column_name
from pedalflow.storage.workspace import materialize

_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Salts:
    """A salt column, ``name``, that extends the join key to spread hot keys over several tasks.

    ``hot`` holds the key columns ``on`` and each key's salt count in column ``name``. It is
    broadcast, so its size must be bounded. All other keys use salt 0.
    """

    hot: DataFrame
    on: Sequence[str]
    name: str

    @classmethod
    def of_heaviest(
        cls, salt_counts: DataFrame, on: Sequence[str], name: str
    ) -> "Salts":
        """Build salts for up to 10,000 keys with the highest salt counts, given one row per key."""
        hot_keys = salt_counts.select(*on, name).filter(F.col(name) > 1)
        return cls(
            materialize(hot_keys.orderBy(F.desc(name), *on).limit(_MAX_HOT_KEYS)),
            on,
            name,
        )

    def deal(self, df: DataFrame, salt_by: ColumnOrName) -> DataFrame:
        """Assign each row a salt by hashing ``salt_by``, so task retries are deterministic."""
        return self._salted(
            df, lambda num_salts: F.pmod(F.xxhash64(salt_by), num_salts)
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._salted(
            lookup, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        with_counts = df.join(F.broadcast(self.hot), list(self.on), "left")
        return with_counts.withColumn(
            self.name, salt_fn(F.coalesce(self.name, F.lit(1)))
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: ColumnOrName,
    how="inner",
) -> DataFrame:
    """Perform an inner or left join, salting each key in proportion to its row count.

    A key is hot if its row count exceeds the average shuffle partition size. There are fewer hot
    keys than partitions, so they are broadcast, and only their lookup rows are replicated. Salts
    are assigned by hashing ``salt_by``. ``df`` is read three times, so it should be a plain scan.
    """
    salt_col = unique_column_name("salt", df, lookup)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.ceil(F.count("*") / max(1.0, df.count() / num_partitions)).alias(
        salt_col
    )
    salts = Salts(
        materialize(df.groupBy(*on).agg(num_salts).filter(F.col(salt_col) > 1)),
        on,
        salt_col,
    )
    # Materializing the lookup gives it a known size, so Spark broadcasts it if it is small.
    salted_lookup = materialize(salts.copy(lookup))
    return (
        salts.deal(df, salt_by).join(salted_lookup, [*on, salt_col], how).drop(salt_col)
    )


def top_keys_by_weight(
    key_weights: DataFrame,
    on: Sequence[str],
    weight_col: str,
    count: int = _MAX_HOT_KEYS,
) -> DataFrame:
    """Return the top ``count`` keys by ``weight_col``, given one row per key."""
    return key_weights.orderBy(F.desc(weight_col), *on).limit(count).select(*on)


def find_hot_keys(
    df: DataFrame, on: Sequence[str], count: int = _MAX_HOT_KEYS
) -> DataFrame:
    """Return the ``count`` most frequent keys, including null keys.

    Every other key accounts for less than ``1 / count`` of the rows.
    """
    count_col = unique_column_name("uses", df)
    return top_keys_by_weight(
        df.groupBy(*on).agg(F.count("*").alias(count_col)), on, count_col, count
    )


def skew_safe_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup with unique keys without shuffling all rows of a hot key to one task.

    Keys from :func:`find_hot_keys` are resolved by a broadcast join, even if they have no match.
    Their rows then pass through the join for the remaining keys, partitioned by a full-row hash.
    Both inputs are read twice. If ``df`` is expensive, pass ``hot_keys`` from a cheaper source.
    """
    on = list(on)
    key_col, hot_value_col, cold_value_col, hash_col = (
        unique_column_name(stem, df, lookup)
        for stem in ("key", "early", "late", "route")
    )
    values = F.struct(*(name for name in lookup.columns if name not in on))
    cast_keys = [F.col(name).cast(df.schema[name].dataType) for name in on]
    hot_lookup = (find_hot_keys(df, on) if hot_keys is None else hot_keys).join(
        lookup, on, "left"
    )
    hot_lookup = hot_lookup.select(
        F.struct(*on).alias(key_col), values.alias(hot_value_col)
    )
    full_lookup = lookup.select(
        *on, F.xxhash64(*cast_keys).alias(hash_col), values.alias(cold_value_col)
    )

    # Struct equality is null-safe for fields, so a null key can also match as a hot key.
    hot_joined = df.withColumn(key_col, F.struct(*on)).join(
        F.broadcast(hot_lookup), key_col, "left"
    )
    partition_hash = F.when(F.isnull(hot_value_col), F.xxhash64(*on)).otherwise(
        F.xxhash64(*df.columns)
    )
    joined = hot_joined.withColumn(hash_col, partition_hash).join(
        full_lookup, [*on, hash_col], "left"
    )
    return joined.withColumn(
        hot_value_col, F.coalesce(hot_value_col, cold_value_col)
    ).select(*df.columns, f"{hot_value_col}.*")
