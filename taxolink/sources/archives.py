"""Checksum verification and distributed extraction of published ZIP archives."""

import posixpath
import re
import shutil
import uuid
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from taxolink.functions.arrow import flat_map
from taxolink.runtime import materialize, scratch_dir, spread
from taxolink.sources.files import (
    open_output_stream,
    fingerprints,
    list_files,
    open_bytes,
)
from taxolink.sources.folders import Folder, PathLike

# Matches one line of sha256sum output.
_DIGEST_LINE = re.compile(r"(?m)^\N{BYTE ORDER MARK}?([0-9a-fA-F]{64}) [ *]?(.+?)\r?$")
_MEMBER_SCHEMA = (
    "archive string, uri string, file_path string, member int, problem string"
)
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ValueError,
)


class ArchiveError(ValueError):
    """Raised when an archive or one of its members is corrupt or fails validation."""


def verify_archives(
    spark: SparkSession, archives: Sequence[PathLike], checksum_file: PathLike
) -> DataFrame:
    """Verify that each archive exists and matches its checksum; return its URI, name and SHA-256."""
    for path in (*archives, checksum_file):
        if not Folder(spark, path).exists():
            raise FileNotFoundError(path)
    entries = _DIGEST_LINE.findall(Folder(spark, checksum_file).read_text())
    expected = [
        f"{digest.lower()} {posixpath.basename(name)}" for digest, name in entries
    ]
    listing = materialize(list_files(spark, archives))
    checksums = listing.join(fingerprints(listing), "file_path")
    checksums = materialize(
        checksums.selectExpr("uri", "file_name AS archive", "sha256")
    )
    if mismatch := checksums.where(
        ~concat_ws(" ", "sha256", "archive").isin(expected)
    ).first():
        raise ArchiveError(
            f"the SHA-256 of {mismatch.archive}, {mismatch.sha256}, is not the listed one"
        )
    return checksums


def _list_members(archive: str, uri: str) -> Iterator[tuple]:
    try:
        with open_bytes(uri) as stream, zipfile.ZipFile(stream) as zip_file:
            for member_index, name in enumerate(zip_file.namelist()):
                yield archive, uri, posixpath.basename(name), member_index, None
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        yield archive, uri, None, None, repr(exc)


def unpack(archives: DataFrame, file_names: Collection[str]) -> DataFrame:
    """Extract members whose base name is in ``file_names`` to the shared directory and list them.

    Every member is read in full by a single task, so corruption anywhere in an archive raises an
    error. Extracted files get generated names, regardless of the paths stored in the archive.
    """
    output_dir = scratch_dir(archives.sparkSession, "unpacked")

    def extract_member(archive, uri, name, member_index, error) -> Iterator[tuple]:
        output_path = f"{output_dir}/{uuid.uuid4().hex}"
        try:
            if not error:
                with open_bytes(uri) as stream, zipfile.ZipFile(stream) as zip_file:
                    with zip_file.open(zip_file.infolist()[member_index]) as source:
                        if name in file_names:
                            with open_output_stream(output_path) as target:
                                shutil.copyfileobj(source, target)
                        while source.read(shutil.COPY_BUFSIZE):
                            pass
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            error = repr(exc)
        yield archive, output_path, name, member_index, error

    members = flat_map(
        spread(archives.select("archive", "uri"), "uri"), _list_members, _MEMBER_SCHEMA
    )
    extracted = materialize(
        flat_map(spread(members, "uri", "member"), extract_member, _MEMBER_SCHEMA)
    )
    if corrupt := extracted.where("problem IS NOT NULL").first():
        raise ArchiveError(f"{corrupt.archive} is damaged: {corrupt.problem}")
    files = extracted.where(col("file_path").isin(*file_names)).drop(
        "member", "problem"
    )
    return files.join(archives.drop("uri"), "archive")
