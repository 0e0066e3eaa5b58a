"""A folder of Parquet tables: the instrument table, the bar table and the
landed responses.

Each table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Appends add part files; nothing is ever deleted. A rewrite (the
repair of the bar table, the refreshed forecast table) writes a new version
folder ``<root>/<name>.v<N>.parquet`` and records it with an empty marker file
``<root>/_versions/<name>/<N>``; readers take the highest version. Old versions
stay where they are until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas
from marketbars.functions.columns import utc_year
from marketbars.session import accept_repeated_keys

#: The bar table may be split into folders by this column.
BAR_YEAR = "bar_year"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return TableStore(spark, root).read(name, schema)


class TableStore:
    """The tables of one deployment, rooted at a folder any executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self, name: str) -> int:
        marker_dir = f"{self.root}/_versions/{name}"
        if not path_exists(self.spark, marker_dir):
            return 0
        fs, hpath, _ = _jvm_fs(self.spark, marker_dir)
        versions = [int(st.getPath().getName()) for st in fs.listStatus(hpath)
                    if st.getPath().getName().isdigit()]
        return max(versions, default=0)

    def path(self, name: str) -> str:
        version = self._version(name)
        if version:
            return f"{self.root}/{name}.v{version}.parquet"
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.TABLES.get(name)
        accept_repeated_keys(self.spark)
        reader = self.spark.read
        df = reader.parquet(self.path(name))
        if schema is None:
            return df
        # Cast to the declared types; Parquet keeps no NOT NULL flags, so the
        # declaration, not the file, is the authority.
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schema.fields])

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table if absent. Returns True if it was created."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("errorifexists") \
            .parquet(self.path(name))
        return True

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows in one write; the table's existing files are untouched.

        The table must be a folder of part files; a table kept as one Parquet
        file is read-only here (copy it into a folder to make it writable).
        """
        path = self.path(name)
        fs, hpath, _ = _jvm_fs(self.spark, path)
        if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
            raise ValueError(f"{path} is a single file; appends need a folder table")
        writer = df.write
        if self.by_year(name):
            writer = df.withColumn(BAR_YEAR, utc_year("opentime")).write.partitionBy(BAR_YEAR)
        writer.mode("append").parquet(path)

    def by_year(self, name: str) -> bool:
        """Whether the table is split into folders by year."""
        return name == "daily_bars" and BAR_YEAR in self.spark.read.parquet(self.path(name)).columns

    def read_bars_since(self, opentime: int) -> DataFrame:
        """Stored bars from an open time on; of a table split by year, only the folders that can hold them."""
        since = F.lit(opentime).cast("long")
        if not self.by_year("daily_bars"):
            return self.read("daily_bars").filter(F.col("opentime") >= since)
        rows = self.spark.read.parquet(self.path("daily_bars")).filter((F.col(BAR_YEAR) >= utc_year(since)) & (F.col("opentime") >= since))
        return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DAILY_BARS.fields])

    def rewrite(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and make it current.

        ``df`` must not read the table lazily (checkpoint it first), because
        readers switch to the new version as soon as its marker exists.
        """
        version = self._version(name) + 1
        target = f"{self.root}/{name}.v{version}.parquet"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.mode("errorifexists").parquet(target)
        fs, hpath, _ = _jvm_fs(self.spark, f"{self.root}/_versions/{name}/{version}")
        fs.create(hpath, False).close()
        return target
