"""Write a small number of large Parquet files in parallel.

Spark writes each file from a single task. Here every task writes its row groups to its own segment
of a shared file, and only the metadata is collected to build the footer. This requires a mounted
file system, since HDFS and object stores do not support random-access writes.
"""

import io
import os
import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from staffmart.sources.filesystem import get_local_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAGIC = b"PAR1"
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_UNPACKED_ROW_GROUP_BYTES = 64 * 2**20
# Network mounts write whole memory pages, so segments must not share a page.
_PAGE_BYTES = 2**16
_CODECS = {"uncompressed": "none"} | {
    name: name for name in ("none", "snappy", "gzip", "zstd")
}
_PRIMITIVE_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class _FileSegment(NamedTuple):
    """The byte range of the file at ``path`` reserved for the staging file ``draft``."""

    draft: str
    path: str
    start: int
    end: int


def can_write_in_parallel(df: DataFrame, output_dir: str) -> bool:
    """Return whether the directory is mounted and PyArrow supports the codec and column types."""
    return (
        get_local_path(df.sparkSession, output_dir) is not None
        and _get_codec(df) is not None
        and all(isinstance(field.dataType, _PRIMITIVE_TYPES) for field in df.schema)
    )


def write_in_parallel(df: DataFrame, output_dir: str, max_files: int) -> None:
    """Write at most ``max_files`` files to a new directory, with one partition per task.

    Each partition is first written to a staging file, whose size determines its segment length.
    Retries are idempotent: a task rewrites the same bytes from its staging file at the same offset.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    spark = df.sparkSession
    options = _get_writer_options(df)
    schema = df.schema.json()
    local_dir = get_local_path(spark, output_dir)
    os.makedirs(local_dir)
    with tempfile.TemporaryDirectory(prefix="_drafts-", dir=local_dir) as staging_dir:
        staging_files = df.mapInArrow(
            lambda batches: _write_staging_file(batches, staging_dir, schema, options),
            "draft string, size bigint",
        ).collect()
        segments = []
        for n in range(min(max_files, len(staging_files))):
            path = f"{local_dir}/part-{n:05d}-{uuid.uuid4()}.parquet"
            segments += _allocate_segments(path, staging_files[n::max_files])
        rdd = spark.sparkContext.parallelize(segments, max(len(segments), 1))
        _write_footers(
            segments,
            rdd.map(lambda segment: _write_segment(segment, options)).collect(),
        )
    if segments:
        open(f"{local_dir}/_SUCCESS", "x").close()
    else:
        df.limit(0).write.parquet(output_dir, mode="append")


def _get_codec(df: DataFrame) -> str | None:
    return _CODECS.get(
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()
    )


def _get_writer_options(df: DataFrame) -> dict:
    # PyArrow omits NaN from min/max statistics, so predicate pushdown would skip rows with NaN.
    stats_cols = [name for name, dtype in df.dtypes if dtype not in ("float", "double")]
    return {
        "compression": _get_codec(df),
        "write_statistics": stats_cols,
        "write_page_index": False,
    }


def _write_staging_file(
    batches: Iterator[pa.RecordBatch],
    staging_dir: str,
    spark_schema: str,
    options: dict,
) -> Iterator[pa.RecordBatch]:
    non_empty_batches = filter(len, batches)
    first_batch = next(non_empty_batches, None)
    if first_batch is None:
        return
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    schema = first_batch.schema.with_metadata({_SPARK_SCHEMA_KEY: spark_schema})
    with pa.OSFile(path, "wb") as file, pq.ParquetWriter(
        file, schema, **options
    ) as writer:
        _write_row_groups(
            writer, _iter_row_groups(chain([first_batch], non_empty_batches))
        )
    yield pa.record_batch([[path], [os.path.getsize(path)]], names=["draft", "size"])


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _UNPACKED_ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_row_groups(writer: pq.ParquetWriter, row_groups: Iterable[pa.Table]) -> None:
    """Write row groups, combining chunks first so the encoded size does not depend on batching."""
    for row_group in row_groups:
        writer.write_table(row_group.combine_chunks(), row_group_size=len(row_group))


def _allocate_segments(
    path: str, staging_files: Iterable[tuple[str, int]]
) -> list[_FileSegment]:
    with open(path, "xb") as file:
        start = file.write(_MAGIC)
    segments = []
    for staging_path, size in staging_files:
        end = start + size
        segments.append(_FileSegment(staging_path, path, start, end))
        start = end + -end % _PAGE_BYTES
    return segments


class _SwitchableSink(io.RawIOBase):
    """A stream that forwards writes to ``file`` when it is set and discards them otherwise."""

    file = None

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        return len(data) if self.file is None else self.file.write(data)


def _write_segment(segment: _FileSegment, options: dict) -> pq.FileMetaData:
    """Write staged row groups to their segment and return metadata with their final offsets."""
    sink = _SwitchableSink()
    footers = []
    padding = pa.py_buffer(bytes(2**24))
    stream = pa.PythonFile(sink, mode="w")
    with pa.OSFile(segment.draft) as source, open(segment.path, "r+b") as file:
        reader = pq.ParquetFile(source)
        row_groups = (
            reader.read_row_group(n, use_threads=False)
            for n in range(reader.num_row_groups)
        )
        writer = pq.ParquetWriter(
            stream, reader.schema_arrow, metadata_collector=footers, **options
        )
        with writer:
            # The writer derives offsets from the stream position, so pad up to the segment start.
            while gap := segment.start - stream.tell():
                stream.write(padding[:gap])
            file.seek(segment.start)
            sink.file = file
            _write_row_groups(writer, row_groups)
            sink.file = None
        if file.tell() > segment.end:
            raise OSError(f"{segment.draft} outgrew its stretch of {segment.path}")
    return footers[0]


def _write_footers(
    stretches: list[_FileSegment], segment_metadata: list[pq.FileMetaData]
) -> None:
    footers, end_offsets = {}, {}
    for segment, metadata in zip(stretches, segment_metadata):
        if segment.path in footers:
            footers[segment.path].append_row_groups(metadata)
        else:
            footers[segment.path] = metadata
        end_offsets[segment.path] = segment.end
    for path, footer in footers.items():
        buffer = pa.BufferOutputStream()
        footer.write_metadata_file(buffer)
        with open(path, "r+b") as file:
            file.seek(end_offsets[path])
            file.write(buffer.getvalue()[len(_MAGIC) :])
