"""Path utilities and temporary tables on the cluster's shared file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, location: str | SharedPath):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self._location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> SharedPath:
        self._files.mkdirs(self._path)
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of the entries named ``<prefix><number>``."""
        return sorted(int(name.removeprefix(prefix)) for name in self.names(prefix))

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write the file atomically, so that readers never see partial content."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext")
        file_context.getFileContext(self._files.getUri(), self._files.getConf()).rename(
            temp_path, self._path, options
        )

    def create_marker(self) -> OwnedPath | None:
        """Create an empty marker file and return its path, or ``None`` if it already exists."""
        return (
            OwnedPath(self.spark, self)
            if self._files.createNewFile(self._path)
            else None
        )

    def move_to(self, target: SharedPath) -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class OwnedPath(SharedPath):
    """A path created by the current run. Only owned paths can be deleted."""

    @classmethod
    def inside(cls, parent: SharedPath, prefix: str) -> OwnedPath:
        """Return a new, uniquely named path under ``parent``."""
        return cls(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def publish_as(self, target: SharedPath) -> OwnedPath:
        """Move completed output to its final path."""
        self.move_to(target)
        return OwnedPath(self.spark, target)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> OwnedPath:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def pin_or_validate_settings(
    state_dir: SharedPath, settings: Mapping[str, object]
) -> None:
    """Persist the settings for ``state_dir`` on first use, and raise if they differ later."""
    settings_file = state_dir / "settings.json"
    requested = json.dumps(settings, sort_keys=True, default=str)
    if not settings_file.exists():
        settings_file.write_text(requested)
    elif (pinned := settings_file.read_text()) != requested:
        raise ValueError(
            f"{state_dir} was started with {pinned} and cannot go on with {requested}"
        )


@dataclass
class _TempTableScope:
    """The scratch directories and cached DataFrames of one ``temporary_tables`` block."""

    folders: list[OwnedPath] = field(default_factory=list)
    caches: list[DataFrame] = field(default_factory=list)


_current_scope: ContextVar[_TempTableScope | None] = ContextVar("scope", default=None)


def get_scratch_root(spark: SparkSession) -> SharedPath:
    """This library's part of the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root) / "tidemark"


def create_scratch_path(spark: SparkSession, prefix: str) -> OwnedPath:
    """Return a new scratch path, cleaned up by the enclosing ``temporary_tables`` block, if any."""
    path = OwnedPath.inside(get_scratch_root(spark), prefix)
    if scope := _current_scope.get():
        scope.folders.append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it.

    The table survives executor loss, allows column pruning in later scans, and gives the planner
    accurate size statistics. Outside ``temporary_tables`` it is kept until the application exits.
    """
    path = create_scratch_path(df.sparkSession, "table")
    df.write.parquet(str(path))
    if not _current_scope.get():
        path.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Cache ``df`` until the enclosing ``temporary_tables`` block exits; a no-op outside one.

    Suitable for micro-batches, which are bounded in size. Spark recomputes lost partitions.
    """
    if (scope := _current_scope.get()) and not df.is_cached:
        scope.caches.append(df.persist())
    return df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Clean up the scratch directories and caches created inside the block on exit.

    Results may read lazily from those directories, so write or collect them before exiting.
    """
    scope = _TempTableScope()
    token = _current_scope.set(scope)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for df in reversed(scope.caches):
            df.unpersist()
        for path in scope.folders:
            path.remove()


def tidies_up(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``func`` to delete, on return, its scratch directories that the result does not read."""

    @wraps(func)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _current_scope.get()
        with temporary_tables():
            result = func(*args, **kwargs)
            scratch_paths = _current_scope.get().folders
            source_paths = " ".join(_iter_source_paths(result))
            for path in [path for path in scratch_paths if path.name in source_paths]:
                scratch_paths.remove(path)
                if outer_scope:
                    outer_scope.folders.append(path)
                else:
                    path.remove_at_exit()
        return result

    return wrapper


def _iter_source_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths that ``df`` scans.

    Unlike ``inputFiles``, this covers subqueries and does not list files.
    """

    def iter_scala_seq(scala_seq) -> Iterator:
        return (scala_seq.apply(i) for i in range(scala_seq.size()))

    analyzed_plan = df._jdf.queryExecution().analyzed()
    for plan in [analyzed_plan, *iter_scala_seq(analyzed_plan.subqueriesAll())]:
        for leaf in iter_scala_seq(plan.collectLeaves()):
            relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                yield relation.location().rootPaths().mkString(" ")
