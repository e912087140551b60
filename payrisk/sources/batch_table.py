"""A Parquet table written in numbered batches, for merges and streams that must be safe to restart."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.operators.ordering import first_per_group
from payrisk.runtime import get_shuffle_partitions
from payrisk.sources.files import FilePath

_METADATA_FILE = "_table.json"
_BATCHES_PER_COMPACTION = 100
# Batch numbers map to this many nested two-digit directories, so no directory has more than 100 entries.
_DIRECTORY_LEVELS = 4
_MAX_BATCH_NUMBER = 100**_DIRECTORY_LEVELS - 1


class BatchTable:
    """A table with atomic, idempotent batch writes: each batch number is committed once, as its own directory.

    With ``keys``, a batch holds at most one row per key and replaces that key's previous row, so an upsert writes
    only the changed rows. Compaction runs every 100 batches and writes a full snapshot of the current rows; without
    keys, it merges those 100 batches into one. Snapshots and the first batch are hash-partitioned by key, so point
    lookups benefit from partition pruning. Data is never deleted; batches that have been compacted can be removed by
    a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = FilePath(spark, path)
        metadata = (self._root / _METADATA_FILE).require("table").read_json()
        self._schema = StructType.fromJson(metadata["schema"])
        self._keys = metadata["keys"]
        self._buckets = metadata["buckets"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return (FilePath(spark, path) / _METADATA_FILE).exists()

    @classmethod
    def open_or_create(
        cls, template_df: DataFrame, path: str, keys: Sequence[str] = ()
    ) -> BatchTable:
        """Open the table at ``path``, creating an empty one with the schema of ``template_df`` if needed.

        A new table's hash bucket count is the session's number of shuffle partitions.
        """
        spark = template_df.sparkSession
        if not (root := FilePath(spark, path)).exists():
            metadata = {
                "schema": template_df.schema.jsonValue(),
                "keys": list(keys),
                "buckets": get_shuffle_partitions(spark),
            }
            with root.publishing() as staging_dir:
                (staging_dir / _METADATA_FILE).write_json(metadata)
        return cls(spark, path)

    @property
    def last_batch(self) -> int:
        """The highest committed batch number, or -1 for a new table."""
        return max(
            next(self._latest_first(kind), -1) for kind in ("changes", "compacted")
        )

    def write(self, df: DataFrame, batch: int | None = None) -> bool:
        """Write a batch, by default the next one. Return ``False`` without writing if it is already committed."""
        last_batch = self.last_batch
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return False
        if batch > _MAX_BATCH_NUMBER:
            raise ValueError(f"Batch numbers end at {_MAX_BATCH_NUMBER:,}")
        self._publish(df, "changes" if last_batch >= 0 else "compacted", batch)
        if batch - next(self._latest_first("compacted")) >= _BATCHES_PER_COMPACTION:
            self.compact()
        return True

    def compact(self) -> None:
        """Compact the batches written since the last compaction into a single directory."""
        last_compacted = next(self._latest_first("compacted"), -1)
        last_batch = self.last_batch
        if last_compacted < last_batch:
            self._publish(
                (
                    self.read()
                    if self._keys
                    else self.changes(last_compacted).hint("rebalance")
                ),
                "compacted",
                last_batch,
            )

    def changes(self, after: int) -> DataFrame:
        """Return all rows from batches later than ``after``, which must not precede the table's first batch."""
        return self._scan(
            "changes",
            list(takewhile(lambda batch: batch > after, self._latest_first("changes"))),
        )

    def read(
        self, as_of: int = _MAX_BATCH_NUMBER, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the given batch, by default the latest.

        If ``near`` is given, it must contain the key columns, and only the buckets for its keys are read.
        """
        compacted_batches = self._latest_first("compacted", as_of)
        last_compacted = next(compacted_batches, -1)
        base_batches = [last_compacted] * (last_compacted >= 0) + (
            [] if self._keys else list(compacted_batches)
        )
        change_batches = list(
            takewhile(
                lambda batch: batch > last_compacted,
                self._latest_first("changes", as_of),
            )
        )
        buckets = (
            None
            if near is None
            else [
                bucket for bucket, in near.select(self._bucket()).distinct().collect()
            ]
        )
        base_df = self._scan("compacted", base_batches, buckets)
        if not change_batches:
            return base_df
        changes_df = self._scan("changes", change_batches, buckets)
        if self._keys:
            # The base is usually much larger than the changes, so filter it and deduplicate only the changes.
            base_df = base_df.join(changes_df, self._keys, "left_anti")
            if len(change_batches) > 1:
                changes_df = changes_df.withColumn(
                    "_file", F.col("_metadata.file_path")
                )
                changes_df = first_per_group(changes_df, self._keys, F.desc("_file"))
        return base_df.select(*self._schema.names).union(
            changes_df.select(*self._schema.names)
        )

    def _bucket(self) -> Column:
        keys = (F.col(name).cast(self._schema[name].dataType) for name in self._keys)
        return F.pmod(F.xxhash64(*keys), F.lit(self._buckets))

    def _folder(self, kind: str, batch: int) -> FilePath:
        digits = f"{batch:0{2 * _DIRECTORY_LEVELS}d}"
        return self._root / "/".join(
            [kind, *(digits[i : i + 2] for i in range(0, len(digits), 2))]
        )

    def _latest_first(
        self, kind: str, max_batch: int = _MAX_BATCH_NUMBER
    ) -> Iterator[int]:
        """Iterate over the batch numbers of the given kind in descending order, listing directories lazily."""

        def walk_batches(directory: FilePath, start: int, span: int) -> Iterator[int]:
            for name in sorted(directory.entries(), reverse=True):
                if (batch := start + int(name) * span) <= max_batch:
                    yield from (
                        walk_batches(directory / name, batch, span // 100)
                        if span > 1
                        else [batch]
                    )

        return walk_batches(self._root / kind, 0, 100 ** (_DIRECTORY_LEVELS - 1))

    def _is_partitioned(self, kind: str) -> bool:
        return bool(self._keys) and kind == "compacted"

    def _publish(self, df: DataFrame, kind: str, batch: int) -> None:
        df = df.select(*self._schema.names)
        with self._folder(kind, batch).publishing() as staging_dir:
            if self._is_partitioned(kind):
                bucketed_df = df.withColumn("key_bucket", self._bucket()).hint(
                    "rebalance", "key_bucket"
                )
                bucketed_df.write.partitionBy("key_bucket").parquet(str(staging_dir))
            else:
                df.write.parquet(str(staging_dir))

    def _scan(
        self, kind: str, batches: Sequence[int], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        schema = StructType(list(self._schema)).add("key_bucket", "long")
        df = self._spark.read.schema(schema).parquet(
            *(str(self._folder(kind, batch)) for batch in batches)
        )
        if buckets is not None:
            df = df.filter(
                (
                    F.col("key_bucket")
                    if self._is_partitioned(kind)
                    else self._bucket()
                ).isin(buckets)
            )
        return df.drop("key_bucket")
