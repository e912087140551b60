"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from payrisk.functions.numeric import sum_columns, quoted
from payrisk.runtime import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.payrisk.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_HOT_KEYS = 1000
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 48


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum_columns(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _size_in_bytes(x, element_type)
        )
        return F.zeroifnull(total_bytes) + _BYTES_PER_FIELD
    if isinstance(data_type, StringType):
        return F.zeroifnull(F.octet_length(value)) + _BYTES_PER_FIELD
    return F.lit(_BYTES_PER_FIELD)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated size, using actual string lengths, is within the broadcast limit."""
    row_size = sum_columns(
        (_size_in_bytes(table[c.name], c.dataType) for c in table.schema),
        start=_BYTES_PER_ROW,
    )
    return (table.agg(F.sum(row_size)).first()[0] or 0) <= broadcast_limit(table)


def salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key, using more buckets than partitions to allow for collisions."""
    return 4 * min(get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching the top N keys of ``df`` by frequency, where N is the shuffle partition count.

    No other key can have more rows than an average partition. Only hashes are collected, since keys can be
    arbitrarily long; a hash collision only causes a rare key to be treated as hot.
    """
    return _is_top_key(df.groupBy(key).count(), key)


def _is_top_key(key_counts: DataFrame, key: str) -> Column:
    top_n = min(get_shuffle_partitions(key_counts.sparkSession), MAX_HOT_KEYS)
    counts = key_counts.select(F.xxhash64(key).alias("hash"), "count")
    hashes = [
        f"{row['hash']}L" for row in counts.orderBy(F.desc("count"), "hash").take(top_n)
    ]
    return (
        F.expr(f"xxhash64({quoted(key)}) IN ({', '.join(hashes)})")
        if hashes
        else F.lit(False)
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    *more_keys: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join the batch ``facts`` to ``table``, which must have one row per key and should be stored or checkpointed.

    Uses a broadcast join if ``table`` fits the broadcast limit, and ``salted_lookup`` otherwise.
    """
    if not fits_broadcast(table):
        return salted_lookup(facts, table, key, *more_keys, key_counts=key_counts)
    return _select_fact_columns_first(
        facts.join(F.broadcast(table), [key, *more_keys], "left"), facts
    )


def salted_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    *more_keys: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform ``lookup`` as a shuffle join, salting hot and null values of ``key`` across partitions.

    Finding the hot keys takes an extra pass over ``facts``, unless the caller provides precomputed ``key_counts``
    with the columns ``key`` and ``count``.
    """
    is_hot = F.isnull(key) | _is_top_key(
        facts.groupBy(key).count() if key_counts is None else key_counts, key
    )
    n_salts = salt_bucket_count(facts)
    salt_col = unique_column_name(facts, "salt")
    # Hash the partition ID and numeric IDs so that, unlike a random salt, the value is stable across task retries.
    id_cols = [
        quoted(column) for column, data_type in facts.dtypes if data_type == "bigint"
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *id_cols), F.lit(n_salts))
    salted = facts.withColumn(salt_col, F.when(is_hot, salt).otherwise(0))
    replicated = table.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return _select_fact_columns_first(
        salted.join(replicated, [key, *more_keys, salt_col], "left").drop(salt_col),
        facts,
    )


def _select_fact_columns_first(joined: DataFrame, facts: DataFrame) -> DataFrame:
    return joined.select(*map(quoted, dict.fromkeys([*facts.columns, *joined.columns])))


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join ``table`` (one row per key) to the keys in ``batch``, avoiding a shuffle unless the batch is large."""
    keys = batch.select(key)
    return table.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys.distinct(), key, "left_semi"
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )
