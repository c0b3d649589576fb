"""Directory operations for any Hadoop-compatible file system (HDFS, S3A, local, ...)."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# In a large fleet, an address repeats only after many rows. With the default page and dictionary
# sizes, Parquet finds no repeats and falls back from dictionary encoding to plain encoding.
PARQUET_SIZES = {
    "parquet.page.row.count.limit": 200_000,
    "parquet.page.size": 4 * 2**20,
    "parquet.dictionary.page.size": 4 * 2**20,
    "parquet.block.size": 32 * 2**20,
}


def write_parquet(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Write Parquet with the session's codec, or zstd, which compresses addresses and ids well."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    writer = df.write.options(**PARQUET_SIZES)
    writer.parquet(path, partitionBy=list(partition_cols) or None, compression=codec)


class Folder:
    """File system operations relative to a root directory. No table data is read on the driver."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}"

    def uri(self, rel_path: str) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._files.makeQualified(self._at(rel_path)).toString()

    def is_same(self, other_root: str) -> bool:
        return self.uri("") == Folder(self._spark, other_root).uri("")

    def exists(self, rel_path: str = "") -> bool:
        return self._files.exists(self._at(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        return [
            path.rpartition("/")[2] for path in self.glob(f"{rel_path}/*".lstrip("/"))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching relative paths, fetched from the JVM as a single string."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        jvm = self._spark._jvm
        depth = pattern.count("/") + 1
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def read_parquet(self, subdirs: Sequence[str], fields: Sequence[str]) -> DataFrame:
        """Read Parquet files from `subdirs`. `fields` must include the partition columns."""
        reader = self._spark.read.schema(", ".join(fields))
        if not subdirs:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.root).parquet(*map(self.path, subdirs))

    def create(self, rel_path: str = "") -> None:
        self._files.mkdirs(self._at(rel_path))

    def put(self, rel_path: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = f"_unfinished-{uuid4().hex}"
        with closing(self._files.create(self._at(temp_path), False)) as file:
            file.write(text.encode())
        self.move(temp_path, rel_path)

    def get(self, rel_path: str) -> str:
        with closing(self._files.open(self._at(rel_path))) as file:
            return file.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        destination = self._at(target)
        if not self._files.exists(parent := destination.getParent()):
            self._files.mkdirs(parent)
        if not self._files.rename(self._at(source), destination):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subdirectory and delete it on exit."""
        name = f"_staging-{uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def temporary(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = f"intermediate-{uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._at(name))
        return name

    def _at(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
