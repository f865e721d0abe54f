"""Append-only Parquet tables that use hash buckets to look up keys without a full scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.joins import broadcast_if_small
from riskloom.runtime import estimate_partitions_by_size
from riskloom.sources.storage import read_text_file, save_table, write_text_file

BUCKET_BYTES = 64 << 20


@dataclass(frozen=True)
class BucketedTable:
    """A table stored as numbered layers, each partitioned by the hash bucket of `key`.

    The caller tracks which layers are committed and reads the table as of the latest one.
    """

    spark: SparkSession
    path: str
    ddl: str
    key: str

    def create(self, df: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
        """Write layer 0, fixing the bucket count at one per `bucket_bytes` of input files."""
        write_text_file(
            self.spark,
            f"{self.path}/_BUCKETS",
            str(estimate_partitions_by_size(df, bucket_bytes)),
        )
        return self.append(0, df)

    def append(self, layer: int, df: DataFrame) -> DataFrame:
        """Write a layer, overwriting any previous attempt, and return its rows."""
        bucketed_df = df.selectExpr(
            *self._columns, f"{self._bucket_of_key()} AS bucket"
        )
        # Unlike a repartition, a rebalance splits a skewed bucket across tasks.
        rebalanced_df = bucketed_df.hint("rebalance", "bucket")
        return save_table(rebalanced_df, f"{self.path}/layer={layer}", ["bucket"]).drop(
            "bucket"
        )

    def read(self, layer: int = 0) -> DataFrame:
        """Read all rows up to and including `layer`."""
        return self._scan(layer).select(self._columns)

    def look_up(self, keys: DataFrame, layer: int = 0) -> DataFrame:
        """Return the rows matching `keys` as of `layer`, scanning only those keys' buckets."""
        buckets = keys.selectExpr(self._bucket_of_key()).distinct().collect()
        bucket_list = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
        pruned_df = self._scan(layer).filter(f"bucket IN ({bucket_list})")
        matched_df = pruned_df.join(
            broadcast_if_small(keys.select(self.key)), self.key, "left_semi"
        )
        return matched_df.select(self._columns)

    def _scan(self, layer: int) -> DataFrame:
        reader = self.spark.read.schema(f"{self.ddl}, bucket int").option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/layer={i}" for i in range(layer + 1)))

    def _bucket_of_key(self) -> str:
        num_buckets = read_text_file(self.spark, f"{self.path}/_BUCKETS")
        if num_buckets is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return f"int(pmod(xxhash64(string({self.key})), {num_buckets}))"

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names
