"""I/O with no built-in Spark source or sink: GET requests and file access by exact name.

These functions run on the executors. They are pickled by value with each task, so the executors
don't need the package installed.
"""

from __future__ import annotations

import gzip
import posixpath
import sys
import uuid
import zlib
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# File systems with atomic writes: a file is visible only once it is complete.
OBJECT_STORES = ("s3", "gcs", "abfs")

GZIP_MAGIC = b"\x1f\x8b"

# Spark and Arrow require a single value to be smaller than 2 GiB.
MAX_FILE_BYTES = (2 << 30) - (1 << 20)

# Target size of the file batches returned to Spark. A task holds several copies of each batch.
BATCH_BYTES = 1 << 20

# Each row is a file or, if `size_bytes` is null, a directory that has not been listed yet.
LISTING_SCHEMA = pa.schema(
    {"filename": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)

RESPONSE_FIELDS = (
    pa.field("http_status", pa.int32()),
    pa.field("request_error", pa.string()),
    pa.field("body", pa.string()),
)


def get(
    url: str | None, timeout: float, schemes: Collection[str]
) -> tuple[int | None, str | None, str | None]:
    """GET `url` and return (http_status, request_error, body) without raising on failure."""
    try:
        if urlsplit(url or "").scheme not in schemes:
            raise ValueError(f"the URL must start with one of {', '.join(schemes)}")
        request = Request(url, headers={"Accept": "application/json"})
        with urlopen(request, timeout=timeout) as response:
            body = response.read().decode(response.headers.get_content_charset("utf-8"))
            return response.status or 200, None, body
    except HTTPError as error:
        return error.code, None, None
    except (OSError, HTTPException, ValueError, LookupError) as error:
        return None, f"{type(error).__name__}: {error}", None


def get_all(
    batches: Iterator[pa.RecordBatch],
    url_column: str,
    timeout: float,
    schemes: Collection[str],
    connections: int,
) -> Iterator[pa.RecordBatch]:
    """Fetch the URLs concurrently and append the response columns to each row."""
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            # Process small chunks to limit the number of response bodies held in memory.
            for offset in range(0, batch.num_rows, 16 * connections):
                chunk = batch.slice(offset, 16 * connections)
                urls = chunk[url_column].to_pylist()
                responses = pool.map(lambda url: get(url, timeout, schemes), urls)
                for field, values in zip(RESPONSE_FIELDS, zip(*responses)):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk


def resolve_arrow_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, location = folder.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def put_all(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool = False
) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` to its `filename` in `folder` and yield the `new` file count.

    Existing files are skipped. Except on object stores, new files are written to a temporary
    sibling of `folder` and then moved into place, so readers never see partial files and task
    retries are idempotent.
    """
    filesystem, root = resolve_arrow_path(folder)
    temp_dir = "{}/.{}-drafts".format(*posixpath.split(root))
    new_file_count = 0
    for batch in batches:
        for filename, content in zip(batch["filename"].to_pylist(), batch["content"]):
            path = posixpath.normpath(f"{root}/{filename}") + compress * ".gz"
            if not path.startswith(f"{root.rstrip('/')}/"):
                raise ValueError(f"{filename!r} lies outside the folder")
            if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                data = content.as_buffer()
                _write_file(
                    filesystem,
                    path,
                    gzip.compress(data, 6, mtime=0) if compress else data,
                    temp_dir,
                )
                new_file_count += 1
    yield pa.record_batch({"new": [new_file_count]})


def _write_file(
    filesystem: fs.FileSystem, path: str, data: bytes, temp_dir: str
) -> None:
    write_path = (
        path
        if filesystem.type_name in OBJECT_STORES
        else f"{temp_dir}/{uuid.uuid4().hex}"
    )
    if write_path != path:
        filesystem.create_dir(temp_dir)
        filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(data)
    if write_path != path:
        filesystem.move(write_path, path)


def list_all(
    batches: Iterator[pa.RecordBatch], folder: str, to_the_end: bool
) -> Iterator[pa.RecordBatch]:
    """Recursively expand the directory rows in `LISTING_SCHEMA` batches into file rows.

    Unless `to_the_end` is set, stop at any directory with multiple subdirectories and emit those
    for a later pass.
    """
    filesystem, root = resolve_arrow_path(folder)
    prefix = f"{root.rstrip('/')}/"

    for batch in batches:
        sizes = batch["size_bytes"]
        yield pa.record_batch(batch.filter(sizes.is_valid()).columns, LISTING_SCHEMA)
        pending_dirs = batch["filename"].filter(sizes.is_null()).to_pylist()
        while pending_dirs:
            selector = fs.FileSelector(
                (prefix + pending_dirs.pop()).rstrip("/"), allow_not_found=True
            )
            children = [
                (info.path.removeprefix(prefix), info)
                for info in filesystem.get_file_info(selector)
            ]
            entries = [
                (name, f.size, f.mtime_ns // 1000) for name, f in children if f.is_file
            ]
            subdirs = [
                name for name, info in children if info.type == fs.FileType.Directory
            ]
            if to_the_end or len(subdirs) == 1:
                pending_dirs += subdirs
            else:
                entries += [(name, None, None) for name in subdirs]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(LISTING_SCHEMA))
            )


def read_all(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read each row's `filename` from `folder` into a new `content` column."""
    filesystem, root = resolve_arrow_path(folder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, filename in enumerate(batch["filename"].to_pylist(), 1):
            contents.append(_read_file(filesystem, f"{root}/{filename}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or files_read == batch.num_rows:
                chunk = batch.slice(files_read - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's bytes, decompressed if valid gzip, or None if unreadable or too large."""
    try:
        with filesystem.open_input_file(path) as file:
            data = file.read() if file.size() <= MAX_FILE_BYTES else None
    except OSError:
        return None
    if data is None or not data.startswith(GZIP_MAGIC):
        return data
    try:
        decompressed = gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return data
    return decompressed if len(decompressed) <= MAX_FILE_BYTES else None
