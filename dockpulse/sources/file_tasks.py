"""Executor-side file operations: read footers, decode, checksum, copy and write.

Spark cannot read Parquet from a binary column or write a file byte for byte, so these operations
use Arrow. The surrounding logic uses the regular DataFrame API.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

FOOTER_TYPE = pa.struct(
    [
        ("row_count", pa.int64()),
        ("column_names", pa.list_(pa.string())),
        ("schema_text", pa.string()),
    ]
)
COPY_CHUNK_BYTES = 4 << 20
ROWS_PER_BATCH = 10_000

_BAD_FILE_ERRORS = (
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    OSError,
    UnicodeDecodeError,
)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and a path within it."""
    scheme, authority, rest = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    scheme = "s3" if scheme == "s3a" else scheme
    fs, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return fs, root.rstrip("/") + rest


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task leaves no partial target."""
    fs, target_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(target_path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, target_path)


def _read_footer(stream: pa.NativeFile) -> dict | None:
    try:
        parquet_file = pq.ParquetFile(stream)
        schema = parquet_file.schema_arrow
    except _BAD_FILE_ERRORS:
        return None
    return {
        "row_count": parquet_file.metadata.num_rows,
        "column_names": schema.names,
        "schema_text": ", ".join(f"{field.name}: {field.type}" for field in schema),
    }


def footers_of_contents(contents: pa.Array) -> pa.Array:
    """Return the Parquet footer of each binary value, or null if it is missing or unreadable."""
    footers = [
        _read_footer(pa.BufferReader(content.as_buffer())) if content.is_valid else None
        for content in contents
    ]
    return pa.array(footers, FOOTER_TYPE)


def footers_of_paths(paths: pa.Array) -> pa.Array:
    """Return the Parquet footer of each file, or null if the footer is missing or unreadable."""
    footers = []
    for path in paths.to_pylist():
        with open_file(path) as stream:
            footers.append(_read_footer(stream))
    return pa.array(footers, FOOTER_TYPE)


def checksums_of_paths(paths: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each file, streaming its content to keep memory use bounded."""
    checksums = []
    for path in paths.to_pylist():
        with open_file(path) as stream:
            checksums.append(hashlib.file_digest(stream, "sha256").hexdigest())
    return pa.array(checksums, pa.string())


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``path`` to its ``target``, yielding ``name`` and the copied bytes' checksum."""
    for batch in batches:
        checksums = []
        for row in batch.to_pylist():
            digest = hashlib.sha256()
            with open_file(row["path"]) as source, create_file(row["target"]) as target:
                while chunk := source.read(COPY_CHUNK_BYTES):
                    digest.update(chunk)
                    target.write(chunk)
            checksums.append(digest.hexdigest())
        yield pa.record_batch(
            {"name": batch["name"], "source_sha256": pa.array(checksums, pa.string())}
        )


def store_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` value to its ``target`` and yield the written paths."""
    for batch in batches:
        for target_path, content in zip(batch["target"].to_pylist(), batch["content"]):
            with create_file(target_path) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["target"])


def _cast_column(values: pa.ChunkedArray, wanted: pa.DataType) -> pa.ChunkedArray:
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("ns", values.type.tz))
    return values if values.type == wanted else values.cast(wanted)


def _cast_or_null(values: pa.ChunkedArray, wanted: pa.DataType) -> list[pa.Array]:
    """Cast a column to ``wanted``, bisecting on failure to replace uncastable values with null."""
    try:
        return _cast_column(values, wanted).chunks
    except pa.ArrowNotImplementedError:
        return [pa.nulls(len(values), wanted)]
    except pa.ArrowInvalid:
        if not (mid := len(values) // 2):
            return [pa.nulls(len(values), wanted)]
        return _cast_or_null(values[:mid], wanted) + _cast_or_null(values[mid:], wanted)


def _decode_parquet(content: pa.Buffer, wanted: pa.Schema) -> pa.Table:
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        if not set(wanted.names) <= set(parquet_file.schema_arrow.names):
            return wanted.empty_table()
        table = parquet_file.read(wanted.names, use_threads=False)
        table.validate(full=True)
    except _BAD_FILE_ERRORS:
        return wanted.empty_table()
    index_of = table.column_names.index
    columns = [
        pa.chunked_array(
            _cast_or_null(table.column(index_of(field.name)), field.type), field.type
        )
        for field in wanted
    ]
    return pa.Table.from_arrays(columns, schema=wanted)


def decode_contents(
    batches: Iterable[pa.RecordBatch], wanted: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each Parquet ``content`` value into rows, prepending the other input columns.

    Decoding is all-or-nothing per file.
    """
    buffered_tables, buffered_rows = [], 0
    for batch in batches:
        meta = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            table = _decode_parquet(content.as_buffer(), wanted)
            repeated = [pa.repeat(column[index], len(table)) for column in meta.columns]
            buffered_tables.append(
                pa.table(repeated + table.columns, meta.column_names + wanted.names)
            )
            buffered_rows += len(table)
            if buffered_rows >= ROWS_PER_BATCH:
                yield from _rebatch_tables(buffered_tables)
                buffered_tables, buffered_rows = [], 0
    if buffered_rows:
        yield from _rebatch_tables(buffered_tables)


def read_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per file under each ``folder``, replacing that column with its ``content``."""
    for batch in batches:
        for index, folder in enumerate(batch["folder"].to_pylist()):
            fs, fs_path = _resolve_filesystem(folder)
            meta = batch.slice(index, 1).drop_columns("folder")
            for file_info in fs.get_file_info(
                pyarrow.fs.FileSelector(fs_path, recursive=True)
            ):
                if file_info.is_file and not file_info.base_name.startswith("."):
                    with fs.open_input_file(file_info.path) as stream:
                        content = pa.array([stream.read()], pa.large_binary())
                    yield meta.append_column("content", content)


def _rebatch_tables(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    return pa.concat_tables(tables).combine_chunks().to_batches(ROWS_PER_BATCH)
