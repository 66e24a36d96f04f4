"""Small-file I/O, folder listings and scratch space on any Hadoop-compatible file system."""

import functools
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from contextvars import ContextVar
from fnmatch import fnmatchcase
from pathlib import PurePosixPath
from typing import Any, NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from pairprep.session import runs_locally, small_batches

# The source paths of each scratch table in this run, and the tables created by the current step.
_scratch_lineage: dict[str, set[str]] = {}
_step_tables: ContextVar[list[str] | None] = ContextVar("step_tables", default=None)
# Persistent tables that this run created and is therefore allowed to delete.
_owned_tables: set[str] = set()


class DataFile(NamedTuple):
    path: str
    size: int


class ParquetFooter(NamedTuple):
    columns: list[str]
    row_groups: int


def join_path(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(sc: SparkContext, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in Spark query plans."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.isDirectory(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.getContentSummary(hadoop_path).getLength()


def listed_files(df: DataFrame) -> DataFrame:
    """Return every ``file_path`` in a scan's file index, without moving the paths to Python."""
    spark = df.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(paths, string_encoder)
    return DataFrame(dataset.toDF(), spark).toDF("file_path")


def listed_bytes(df: DataFrame) -> int:
    """Return the total size of the files in a scan's file index."""
    return (
        df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .sizeInBytes()
    )


def _seq_to_list(sequence: Any) -> list[Any]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _scanned_roots(df: DataFrame) -> set[str]:
    """Return the root paths of the file scans in a query plan, not the files under them."""
    plan = df._jdf.queryExecution().analyzed()
    leaves = (
        leaf
        for subplan in [plan, *_seq_to_list(plan.subqueriesAll())]
        for leaf in _seq_to_list(subplan.collectLeaves())
    )
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    scans = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        root.toString()
        for rel in scans
        for root in _seq_to_list(rel.location().rootPaths())
    }


def _source_paths(df: DataFrame) -> set[str]:
    return {
        source
        for root in _scanned_roots(df)
        for source in _scratch_lineage.get(root, [root])
    }


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Return whether ``df`` reads any data from ``path``, directly or through scratch tables."""
    if not exists(df.sparkSession, path):
        return False
    target = PurePosixPath(qualify_path(df.sparkSession, path)).parts

    def overlaps(source: tuple[str, ...]) -> bool:
        is_hidden = any(name.startswith(("_", ".")) for name in target[len(source) :])
        segment_matches = (
            name == pattern or fnmatchcase(name, pattern)
            for name, pattern in zip(target, source)
        )
        return all(segment_matches) and not is_hidden

    return any(overlaps(PurePosixPath(source).parts) for source in _source_paths(df))


def data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Lazily yield the files that a Spark reader would find at a file, folder or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)

    def walk(status: Any) -> Iterator[DataFile]:
        if status.isFile():
            yield DataFile(status.getPath().toString(), status.getLen())
            return
        entries = fs.listStatusIterator(status.getPath())
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                yield from walk(entry)

    for match in fs.globStatus(hadoop_path) or ():
        yield from walk(match)


def parquet_footer(spark: SparkSession, path: str) -> ParquetFooter:
    """Read one Parquet file's column names and number of row groups without starting a job."""
    sc = spark.sparkContext
    _, hadoop_path = _resolve_hadoop_path(sc, path)
    reader = getattr(sc._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        sc._jsc.hadoopConfiguration(), hadoop_path
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
        return ParquetFooter(columns, reader.getRowGroups().size())
    finally:
        reader.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a small file into memory, raising ``ValueError`` if it exceeds ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(
            f"{path} has {size} bytes, but at most {max_bytes} are expected"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _create_output_stream(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.create(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with closing(_create_output_stream(spark, path)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path, max_bytes=1 << 24))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def write_owned_table(df: DataFrame, path: str) -> None:
    """Write Parquet to a folder that must not exist yet, and mark it ``_SUCCESS`` when done."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path
    )
    _owned_tables.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder if ``write_owned_table`` created it in this run; return True if deleted."""
    if path not in _owned_tables:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    fs.delete(hadoop_path, True)
    _owned_tables.remove(path)
    return True


def _relative_files(spark: SparkSession, folder: str) -> Iterator[str]:
    prefix = qualify_path(spark, folder) + "/"
    return (file.path.removeprefix(prefix) for file in data_files(spark, folder))


def _copy_to_stream(spark: SparkSession, path: str, sink: Any) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(fs.open(hadoop_path)) as source:
        source.transferTo(sink)


def copy_files(spark: SparkSession, folder: str, target: str) -> None:
    """Copy a folder's non-hidden files into ``target``, overwriting files with the same name."""
    for name in list(_relative_files(spark, folder)):
        with closing(_create_output_stream(spark, join_path(target, name))) as sink:
            _copy_to_stream(spark, join_path(folder, name), sink)


def zip_files(spark: SparkSession, folder: str, target: str) -> None:
    """Zip a folder's non-hidden files into ``target`` without loading them into memory."""
    java_zip = spark._jvm.java.util.zip
    with closing(
        java_zip.ZipOutputStream(_create_output_stream(spark, target))
    ) as archive:
        archive.setLevel(0)
        for name in _relative_files(spark, folder):
            archive.putNextEntry(java_zip.ZipEntry(name))
            _copy_to_stream(spark, join_path(folder, name), archive)


@functools.lru_cache(maxsize=8)
def _run_folder(sc: SparkContext, shared_folder: str) -> str:
    """Create a per-run folder under ``shared_folder`` that is deleted on exit."""
    folder = join_path(shared_folder, f"pairprep-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(sc, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder set by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if shared_folder is None:
        if not runs_locally(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairprep-"))
        shared_folder = sc.getCheckpointDir()
    return join_path(_run_folder(sc, shared_folder), f"{uuid.uuid4().hex[:12]}-{name}")


def materialize(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table in shared storage and read it back.

    Unlike a cache, the table survives executor loss, so upstream requests and model calls are
    never repeated, and downstream joins are planned from its actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    _scratch_lineage[path] = _source_paths(df)
    if (created_paths := _step_tables.get()) is not None:
        created_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def releases_scratch[**P, R](step: Callable[P, R]) -> Callable[P, R]:
    """Decorate a step to delete its intermediate scratch tables when it returns.

    Tables read by a returned DataFrame, alone or in a tuple, are handed to the enclosing step.
    """

    @functools.wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        outer_paths = _step_tables.get()
        created_paths = []
        _step_tables.set(created_paths)
        try:
            result = step(*args, **kwargs)
        finally:
            _step_tables.set(outer_paths)
        outputs = result if isinstance(result, tuple) else [result]
        referenced_paths = {
            root
            for item in outputs
            if isinstance(item, DataFrame)
            for root in _scanned_roots(item)
        }
        for path in set(created_paths) - referenced_paths:
            fs, hadoop_path = _resolve_hadoop_path(
                SparkSession.active().sparkContext, path
            )
            fs.delete(hadoop_path, True)
            del _scratch_lineage[path]
        if outer_paths is not None:
            outer_paths.extend(referenced_paths.intersection(created_paths))
        return result

    return wrapper
