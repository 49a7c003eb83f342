"""Read and write bucketed Parquet directories, so joins on the bucket key avoid a shuffle.

Spark gets bucketing metadata only from its catalog, so a directory is registered as an external
table while it is written or opened. The DataFrame remains usable after the table is dropped.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.functions.sql import text_literal
from musterbook.settings import temporary_setting
from musterbook.sources.files import SharedPath

# Without this, Spark re-sorts a bucket for a join even if it consists of a single sorted file.
_BUCKET_OUTPUT_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class BucketSpec(NamedTuple):
    """Hash bucketing into ``count`` buckets on ``key``, which should not be skewed."""

    key: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if the partitioning matches."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: SharedPath) -> None:
        """Write ``df`` as bucketed Parquet files sorted by the key.

        Call ``arrange`` first, since each task writes one file per bucket it has rows for.
        If ``df`` reads from such files, they feed a sort-merge join without another sort.
        """
        spark = df.sparkSession
        writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
        with _temp_table_name(spark) as name, temporary_setting(
            spark, _BUCKET_OUTPUT_ORDERING_CONF, "true"
        ):
            writer.saveAsTable(name, "parquet", path=path.absolute())

    def read(
        self, spark: SparkSession, schema: StructType, path: SharedPath
    ) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        with _temp_table_name(spark) as name:
            spark.sql(f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
                    LOCATION {text_literal(path.absolute())}""")
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"musterbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
