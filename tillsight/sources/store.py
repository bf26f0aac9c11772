"""Where the report's tables are written, and how new versions replace old ones.

Tables live in the cluster's shared folder, the one ``spark.checkpoint.dir`` names, under
``tillsight/<dataset key>``. The key comes from the source folder and the report parameters but not the run
date, so runs over different sources never overwrite each other and each day's run finds the tables of the last.

Every version of a table has a folder of its own, with a subfolder for each partition. One small file, the
catalog, names the folders that now make up each table. A new version is written beside the old one, and
:meth:`TableStore.publish` then replaces the catalog: a stop at any point leaves all old tables or all new ones.
A version that renews some partitions names the folders of the others, which are not copied. Folders that
neither the catalog nor the one before it names are written over by later versions.

One job at a time may write to a store. Readers need not wait: a frame stays readable until the second
publication after the one that it was read from.

Partitioned writes are rebalanced on the partition columns first (adaptive execution splits a partition that
holds too many rows and merges small ones), so each partition gets a few well-sized files.
"""

from __future__ import annotations

import contextlib
import contextvars
import dataclasses
import datetime as dt
import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Version of the table layout; a new layout gets a new folder rather than mixing with the old.
LAYOUT_VERSION = "4"
CATALOG = "number long, name string, schema string, partitions array<string>, folders array<string>, as_of date"

# The tables that ``keep`` made since the innermost ``discarding_kept`` began.
_made: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("made", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Where it is unset and Spark runs in local mode, a fresh scratch folder is made and set as
    the checkpoint folder. On a cluster an unset folder is an error: a machine-local folder
    would not be visible to the executors.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillsight-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object of ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage, survives lost executors, and gives Spark's planner the table's real size,
    so it broadcasts a small table in later joins and shuffles a large one. The table is deleted when the
    Spark application ends, or on leaving :func:`discarding_kept`.
    """
    spark = df.sparkSession
    run = f"{shared_folder(spark)}/tillsight/kept/{spark.sparkContext.applicationId}"
    path = f"{run}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    files, folder = _file_system(spark, run)
    files.deleteOnExit(folder)
    if _made.get() is not None:
        _made.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def discarding_kept(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`keep` makes inside, on leaving: for jobs whose results are all written elsewhere."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in made:
            files, folder = _file_system(spark, path)
            files.delete(folder, True)


def dataset_key(*parts: object) -> str:
    return hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]


@dataclasses.dataclass(frozen=True)
class Version:
    """One version of a table: its columns, its partition columns, the folder of each partition (one folder for a
    table without), and the run date it was made for."""

    name: str
    schema: str
    partitions: tuple[str, ...]
    folders: tuple[str, ...]
    as_of: dt.date | None = None

    def partition_of(self, folder: str) -> dict[str, str]:
        """The partition values in a folder's path, as text."""
        return dict(part.split("=", 1) for part in folder.split("/")[2:])

    def where(self, wanted: Callable[[dict[str, str]], bool]) -> "Version":
        """Only the partitions whose values are ``wanted``; the folders of others are not even listed."""
        return dataclasses.replace(self, folders=tuple(f for f in self.folders if wanted(self.partition_of(f))))

    def with_partitions_of(self, older: "Version") -> "Version":
        """This version and the partitions of ``older``."""
        return dataclasses.replace(self, folders=older.folders + self.folders)


class TableStore:
    """A folder of report tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # What was published when the first of the unpublished versions was written, and their folders.
        self._before: dict[int, dict[str, Version]] | None = None
        self._unpublished: set[str] = set()

    @classmethod
    def for_dataset(cls, spark: SparkSession, source_dir: str, params: object) -> "TableStore":
        """The store for one source folder and parameter set, inside the shared folder."""
        key = dataset_key(source_dir.rstrip("/"), getattr(params, "key", lambda: params)())
        return cls(spark, f"{shared_folder(spark)}/tillsight/v{LAYOUT_VERSION}/{key}")

    def child(self, name: str) -> "TableStore":
        """A store in a sub-folder, for tables kept apart from this store's."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def _catalogs(self) -> dict[int, dict[str, Version]]:
        """The last two catalogs by number. They take turns in two folders, so one is always whole."""
        try:
            rows = self.spark.read.schema(CATALOG).json(f"{self.root}/catalog-*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        found: dict[int, dict[str, Version]] = {}
        for number, name, schema, partitions, folders, as_of in rows:
            found.setdefault(number, {})[name] = Version(name, schema, tuple(partitions), tuple(folders), as_of)
        return found

    def published(self) -> dict[str, Version]:
        """The current version of each table, by name."""
        catalogs = self._catalogs()
        return catalogs[max(catalogs)] if catalogs else {}

    def write(
        self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), as_of: dt.date | None = None
    ) -> Version:
        """Write ``df`` as a new version of table ``name``, which nobody sees before it is published."""
        if self._before is None:
            self._before = self._catalogs()
        used = {folder for tables in self._before.values() for table in tables.values() for folder in table.folders}
        used = {"/".join(folder.split("/")[:2]) for folder in used} | self._unpublished
        number = next(i for i in range(len(used) + 1) if f"{name}/version={i}" not in used)
        folder = f"{name}/version={number}"
        self._unpublished.add(folder)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.root}/{folder}")
        folders = (folder,)
        if partition_by:
            filled = self.read(Version(name, df.schema.json(), (), folders)).select(*partition_by).distinct().collect()
            folders = tuple("/".join([folder, *(f"{c}={row[c]}" for c in partition_by)]) for row in sorted(filled))
        return Version(name, df.schema.json(), tuple(partition_by), folders, as_of)

    def publish(self, *versions: Version, withdrawn: tuple[str, ...] = ()) -> None:
        """Make ``versions`` the current ones of their tables and end the tables ``withdrawn``, all at once; other
        tables stay as they are."""
        catalogs = self._catalogs() if self._before is None else self._before
        number = max(catalogs, default=0) + 1
        tables = {name: table for name, table in catalogs.get(number - 1, {}).items() if name not in withdrawn}
        tables |= {version.name: version for version in versions}
        rows = [(number, *dataclasses.astuple(version)) for version in tables.values()]
        catalog = self.spark.createDataFrame(rows, CATALOG).coalesce(1)
        catalog.write.mode("overwrite").json(f"{self.root}/catalog-{number % 2}")
        self._before = None
        self._unpublished.clear()

    def read(self, version: Version) -> DataFrame:
        """The rows of one version of a table."""
        schema = StructType.fromJson(json.loads(version.schema))
        if not version.folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{version.name}")
        return reader.parquet(*[f"{self.root}/{folder}" for folder in version.folders]).select(*schema.names)

    def replace(
        self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), as_of: dt.date | None = None
    ) -> DataFrame:
        """Write ``df`` as table ``name``, publish it in place of any earlier version, and return the table."""
        version = self.write(df, name, partition_by, as_of)
        self.publish(version)
        return self.read(version)
