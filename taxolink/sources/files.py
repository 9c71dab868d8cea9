"""List, stream, write and fingerprint files in parallel.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and load
a whole file into memory to hash it. Neither is acceptable for a delivery audit, so tasks access
the files through Arrow's file systems.
"""

import hashlib
import io
import posixpath
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, sha2, substring, substring_index

from taxolink.functions.arrow import flat_map, parse_row_type, to_record_batch
from taxolink.runtime import materialize, spread
from taxolink.sources.folders import Folder, PathLike

_LISTING_SCHEMA = "uri string, file_path string, is_folder boolean"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path (not percent-encoded)."""
    scheme, authority = urlsplit(uri)[:2]
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, bucket = _filesystem_cache[root]
    return filesystem, bucket.rstrip("/") + path


def open_bytes(uri: str, codec: str | None = None) -> BinaryIO:
    """Open a file as a seekable binary stream, or as a stream decompressed with ``codec``."""
    filesystem, path = _resolve_filesystem(uri)
    raw = (
        filesystem.open_input_stream(path, codec)
        if codec
        else filesystem.open_input_file(path)
    )
    return io.BufferedReader(raw, _BUFFER_BYTES)


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open a new file for binary writing, creating its parent folder if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def _list_entries(
    uri: str, prefix: str, recursive: bool
) -> Iterator[tuple[str, str, bool]]:
    filesystem, path = _resolve_filesystem(uri)
    for info in filesystem.get_file_info(fs.FileSelector(path, recursive=recursive)):
        name = posixpath.relpath(info.path, path)
        yield f"{uri}/{name}", posixpath.join(prefix, name), not info.is_file


def _list_top_level(
    uri: str, name: str, recursive: bool
) -> Iterator[tuple[str, str, bool]]:
    filesystem, path = _resolve_filesystem(uri)
    if (info := filesystem.get_file_info(path)).is_file:
        yield uri, name or info.base_name, False
    elif info.type == fs.FileType.Directory:
        yield from _list_entries(uri, name, recursive)


def _expand_entry(
    uri: str, file_path: str, is_folder: bool
) -> Iterable[tuple[str, str, bool]]:
    return (
        _list_entries(uri, file_path, recursive=True)
        if is_folder
        else [(uri, file_path, False)]
    )


def _list_roots(
    spark: SparkSession, roots: Iterable[tuple[PathLike, str]], by_subfolder: bool
) -> DataFrame:
    """List files on the executors, parallelized by root or, with ``by_subfolder``, by subfolder."""
    rows = [(Folder(spark, path).path, name, not by_subfolder) for path, name in roots]
    roots_table = pa.table(
        to_record_batch(
            rows, parse_row_type("uri string, name string, recursive boolean")
        )
    )
    entries = flat_map(
        spark.createDataFrame(roots_table), _list_top_level, _LISTING_SCHEMA
    )
    if by_subfolder:
        entries = flat_map(spread(entries, "uri"), _expand_entry, _LISTING_SCHEMA)
    return spread(entries.where("NOT is_folder").drop("is_folder"), "uri")


def list_files(spark: SparkSession, paths: Iterable[PathLike]) -> DataFrame:
    """List the ``uri`` of every file at or below the given paths, skipping missing paths.

    ``file_path`` is relative to the given folder, or the base name of a given file. All listing
    runs on the executors, and the result is repartitioned evenly regardless of folder layout.
    """
    return _list_roots(spark, ((path, "") for path in paths), by_subfolder=True)


def list_data_files(spark: SparkSession, inputs: Mapping[str, PathLike]) -> DataFrame:
    """List a job's named inputs, excluding the hidden files that Spark's readers skip.

    ``file_path`` is the input name for a single file, and ``<name>/<part>`` for a part file.
    Raises ``FileNotFoundError`` if an input is missing.
    """
    for path in inputs.values():
        if not Folder(spark, path).exists():
            raise FileNotFoundError(path)
    listing = _list_roots(spark, zip(inputs.values(), inputs), by_subfolder=False)
    return listing.where(~col("file_path").rlike("/[_.]"))


def write_files(files: DataFrame, root: PathLike) -> None:
    """Write each row's ``file_bytes`` to its ``file_path`` under a new folder."""
    folder = Folder(files.sparkSession, root)
    if folder.exists():
        raise FileExistsError(folder.path)
    root_uri = folder.path

    def write_file(file_path: str, content: bytes) -> Iterable[tuple]:
        if {"", ".", ".."} & set(file_path.split("/")):
            raise ValueError(f"{file_path!r} is not a plain relative path")
        with open_output_stream(f"{root_uri}/{file_path}") as stream:
            stream.write(content)
        return ()

    flat_map(
        files.select("file_path", "file_bytes"), write_file, "file_path string"
    ).count()


def _hash_file(uri: str, file_path: str) -> Iterator[tuple[str, str, int, str]]:
    digest, size = hashlib.sha256(), 0
    with open_bytes(uri) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            digest.update(chunk)
            size += len(chunk)
    yield file_path, posixpath.basename(file_path), size, digest.hexdigest()


def fingerprints(listing: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of every listed file, in constant memory per file."""
    schema = "file_path string, file_name string, size_bytes bigint, sha256 string"
    return flat_map(listing.select("uri", "file_path"), _hash_file, schema)


def fingerprint_files(spark: SparkSession, paths: Iterable[PathLike]) -> DataFrame:
    """Compute :func:`fingerprints` for the files found by :func:`list_files`."""
    return fingerprints(list_files(spark, paths))


class InputDigests(NamedTuple):
    """A materialized ``table`` of ``file_path`` and ``sha256``, and its checksum ``seal``."""

    table: DataFrame
    seal: str


def compute_input_digests(
    listing: DataFrame, inputs: Mapping[str, PathLike]
) -> InputDigests:
    """Hash the non-empty files found by :func:`list_data_files`; each input needs at least one."""
    digests = materialize(
        fingerprints(listing).where("size_bytes > 0").select("file_path", "sha256")
    )
    # A sum of hashes is independent of file order and can be aggregated in parallel.
    row_hash = sha2(concat("sha256", "file_path"), 256)
    hash_words = (
        conv(substring(row_hash, pos, 16), 16, 10).cast("decimal(28)")
        for pos in (1, 17)
    )
    per_input = digests.groupBy(substring_index("file_path", "/", 1)).agg(
        *map(F.sum, hash_words)
    )
    checksums = {name: word_sums for name, *word_sums in per_input.collect()}
    for name in inputs.keys() - checksums.keys():
        raise FileNotFoundError(f"no input data at {inputs[name]}")
    return InputDigests(digests, repr(sorted(checksums.items())))
