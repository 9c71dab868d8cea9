"""Parse ClaML documents of any size in parallel, with the same result as a single XML parser.

Large documents are split at class start tags. Each split is parsed as a standalone document made of
the prolog, the start tags still open at its beginning, its own text, and the end tags needed to
close it. Entities, namespaces and sections therefore keep their meaning, and the document is
well-formed if every split is. Salvaging applies only to documents that fail to parse.
"""

import codecs
import functools
import io
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from xml.etree.ElementTree import ParseError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, when

from taxolink.functions.arrow import flat_map
from taxolink.operators.skew import split_join
from taxolink.runtime import materialize
from taxolink.sources import markup
from taxolink.sources.classes import FIELD_NAMES, NO_FIELDS, ClassReader, as_concepts
from taxolink.sources.files import list_data_files, open_bytes
from taxolink.sources.folders import PathLike
from taxolink.sources.ranges import Files, read_blocks
from taxolink.sources.salvage import SALVAGED, salvage_large_files, salvage_text
from taxolink.sources.screening import Screened

BAD_ENCODING = "bad_encoding"
MALFORMED = "malformed"
# A class that spans several splits has one row per split; shared_at is its start tag's offset.
_FINDINGS = f"{SALVAGED}, index long, shared_at long, has_parent boolean, fault string"
_PIECE = ["file_no", "uri", "root", "start", "stop", "context", "next_context"]


def parse_split_classes(
    stream: BinaryIO,
    root: int,
    start: int,
    stop: int,
    before: list[dict],
    after: list[dict],
) -> Iterator[tuple]:
    """Yield the class and error rows of a split, given the tags open ``before`` and ``after`` it."""
    reader = ClassReader([tag["at"] for tag in before])
    start_tags = (tag["tag"] for tag in before)
    blocks = chain(
        read_blocks(stream, 0, root), start_tags, read_blocks(stream, start, stop)
    )
    text_chunks = codecs.iterdecode(blocks, "utf-8")
    try:
        try:
            for text in text_chunks:
                yield from ((start, None, *row, None) for row in reader.feed(text))
            end_tags = b"".join(map(markup.end_tag, reversed(after))).decode()
            remaining_rows = reader.close(end_tags, [tag["at"] for tag in after])
            yield from ((start, None, *row, None) for row in remaining_rows)
        except ParseError:
            # Encoding errors take precedence over parse errors, so decode the rest of the split.
            sum(map(len, text_chunks))
            yield start, None, *NO_FIELDS, None, None, None, MALFORMED
    except UnicodeDecodeError:
        yield start, None, *NO_FIELDS, None, None, None, BAD_ENCODING


def _read_split(file_no, uri, root, start, stop, before, after) -> Iterator[tuple]:
    with open_bytes(uri) as stream:
        rows = parse_split_classes(stream, root, start, stop, before, after or [])
        yield from ((file_no, *row) for row in rows)


def _read_small_file(
    salvaging: bool, file_no: int, uri: str, root: int
) -> Iterator[tuple]:
    with open_bytes(uri) as stream:
        document = stream.read()
    rows = list(parse_split_classes(io.BytesIO(document), 0, 0, len(document), [], []))
    if errors := [row for row in rows if row[-1]]:
        salvaged = salvage_text(document, root) if salvaging else []
        rows = chain(errors, ((*row, 0, None, None, None) for row in salvaged))
    return ((file_no, *row) for row in rows)


def _merge_partial_classes(partial_classes: DataFrame) -> DataFrame:
    """Merge each class that spans splits into one row, taking the first value set for each field."""

    def first_value(name: str):
        is_set = col("has_parent") if name == "parent_code" else col(name).isNotNull()
        return min_by(name, when(is_set, col("start"))).alias(name)

    return partial_classes.groupBy("file_no", "shared_at").agg(
        *map(first_value, ["start", "index", *FIELD_NAMES])
    )


def _read_large_files(files: Files, salvaging: bool) -> Iterator[DataFrame]:
    splits = files.cut(
        markup.CLASS_START,
        markup.nesting,
        markup.NESTING_TYPE,
        markup.cuts,
        markup.OPEN_TAGS_TYPE,
        col("root"),
    )
    parsed = materialize(flat_map(splits.select(*_PIECE), _read_split, _FINDINGS))
    errors = parsed.groupBy("file_no").agg(F.min("fault").alias("fault"))
    errors = materialize(errors.where("fault IS NOT NULL"))
    if not errors.isEmpty():
        parsed = split_join(parsed, errors.select("file_no"), ["file_no"], "anti")
        yield errors
        if salvaging:
            failed_files = files.table.join(errors, "file_no", "semi")
            yield salvage_large_files(files.with_table(failed_files))
    yield parsed.where("shared_at IS NULL")
    yield _merge_partial_classes(parsed.where("shared_at IS NOT NULL"))


def prepare_class_documents(listing: DataFrame, any_encoding: bool = True) -> Files:
    """Prepare the listed documents, using declared encodings if ``any_encoding``, else UTF-8."""
    options = {"encoding_of": markup.declared_encoding} if any_encoding else {}
    return Files.prepare(listing, markup.root_offset, "root long", **options)


def scan_classes(files: Files, salvaging: bool = False) -> DataFrame:
    """Return the fields of each ``Class`` below the root element.

    Sorting by ``start`` and ``index`` gives document order. A malformed document produces a single
    row with the error in ``fault`` instead. With ``salvaging``, it also produces its valid classes
    and the raw ``class_xml`` of the invalid ones.
    """
    small_files = files.table.where(~files.is_large).select("file_no", "uri", "root")
    parsed = flat_map(
        small_files, functools.partial(_read_small_file, salvaging), _FINDINGS
    )
    for df in _read_large_files(files, salvaging) if files.any_large else ():
        parsed = parsed.unionByName(df, allowMissingColumns=True)
    return parsed.drop("shared_at", "has_parent")


def read_listed_classes(listing: DataFrame) -> Screened:
    """Read the files in ``listing`` as described in :func:`read_classes`."""
    files = prepare_class_documents(listing)
    files = files.with_table(files.table.where("size > 0"))
    parsed = scan_classes(files, salvaging=True)
    parsed = materialize(parsed.withColumn("row_no", monotonically_increasing_id()))
    is_valid = col("fault").isNull() & col("class_xml").isNull()
    source_files = files.table.selectExpr("file_no", "origin AS file")
    return Screened(
        as_concepts(parsed.where(is_valid), "row_no"),
        split_join(parsed.where(~is_valid), source_files, ["file_no"]).select(
            "file", "class_xml"
        ),
    )


def read_classes(spark: SparkSession, path: PathLike) -> Screened:
    """Read a ClaML document, or a directory of them, into one source concept per ``Class`` element.

    Classes are read at any depth below the root, except inside comments or CDATA. A malformed class
    does not affect the others. The rejected output has one row per malformed class, plus one row
    with a null ``class_xml`` for each ``file`` that is not well-formed.
    """
    return read_listed_classes(list_data_files(spark, {"classes": path}))
