"""Recover the well-formed classes from documents that the XML parser rejected.

The parser stops at the first error, so each ``Class`` element is extracted by its tags and parsed
on its own, without its nested classes. A malformed class then does not affect the others. XML
defines no error recovery, so two heuristics apply: a clearly truncated section masks nothing, and
a namespace prefix counts as bound if it was declared anywhere earlier in the document.
"""

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from taxolink.functions.arrow import flat_map
from taxolink.runtime import materialize
from taxolink.sources import markup
from taxolink.sources.classes import FIELDS, NO_FIELDS, class_fields
from taxolink.sources.files import open_bytes
from taxolink.sources.ranges import Files, read_range

# One row per class at byte offset ``start``: its parsed fields, or its raw XML if malformed.
SALVAGED = f"file_no long, start long, class_xml string, {FIELDS}"
_LEFTOVERS = """ends long, opens long, fragments array<struct<level: long, at: long,
    opens: boolean, closes: boolean, text: binary, prefixes: array<binary>>>"""

_CLASS_TAG = re.compile(
    rb"""<Class(?=[\s/>])(?:(?:[^"'<>/]++|"[^"<]*+"|'[^'<]*+')*+/>)?|</Class\s*>"""
)
_DECLARATION = re.compile(rb"xmlns:((?!xml)[A-Za-z_][\w.-]*)\s*=")
_LONGEST_SECTION = 4 << 20
# Placeholder for an extracted class, so that the text on either side is not merged.
_STAND_IN = b"<_/>"


def _opens_section(
    text: bytes, following: Callable[[], bytes], mark: bytes, body: int
) -> bool:
    """Return whether the delimiter ``mark`` opens a complete section rather than a truncated one.

    A truncated section would match a later section's closing delimiter. This is assumed if ``mark``
    recurs before that delimiter, either in a comment, where XML forbids it, or inside a class that
    started after the first occurrence.
    """
    closing_delimiter = markup.SECTION_DELIMITERS[mark]
    if text.find(closing_delimiter, body) < 0:
        text = text[body : body + _LONGEST_SECTION] + following()
        body = 0
    if (end := text.find(closing_delimiter, body, body + _LONGEST_SECTION)) < 0:
        return False
    if (repeat_offset := text.rfind(mark, body, end)) < 0:
        return True
    tags = _CLASS_TAG.findall(text, body, repeat_offset)
    return mark != b"<!--" and (not tags or tags[-1].endswith(b">"))


def _mask_sections(
    text: bytes, inside: bytes, following: Callable[[], bytes] = bytes
) -> tuple:
    return markup.mask_sections(
        text, inside, functools.partial(_opens_section, text, following)
    )


def _parse_class_fragment(
    start: int, text: bytes, prolog: bytes, prefixes: Iterable[bytes]
) -> tuple:
    declarations = b"".join(b' xmlns:%b="%b"' % (name, name) for name in set(prefixes))
    fields = class_fields(b"%b<_%b>%b</_>" % (prolog, declarations, text))
    return (
        start,
        None if fields else text.decode(errors="replace"),
        *(fields or NO_FIELDS),
    )


class _ClassExtractor:
    """Extracts the classes from a split that begins at ``start``, outside any section."""

    def __init__(
        self, text: bytes, start: int, prolog: bytes, prefixes: Iterable[bytes] = ()
    ):
        self.text = text
        self.start = start
        self.prolog = prolog
        self.declared = dict.fromkeys(prefixes, -1)
        for match in _DECLARATION.finditer(text):
            self.declared.setdefault(match[1], match.start())
        # ``ended`` holds the text of each class that started before this split and ended in it.
        # ``levels`` is a stack of (offset, text parts): the enclosing level, then each open class.
        self.ended, self.levels = [], [(start, [])]

    def prefixes(self, before: int) -> list[bytes]:
        return [name for name, offset in self.declared.items() if offset < before]

    def classes(self) -> Iterator[tuple]:
        """Yield the parse result of each class fully contained in the split."""
        consumed = 0
        for tag in _CLASS_TAG.finditer(
            _mask_sections(self.text, markup.OUTSIDE_SECTION)[0]
        ):
            self.levels[-1][1].append(self.text[consumed : tag.start()])
            consumed = tag.end()
            if not tag[0].startswith(b"</"):
                self.levels.append((self.start + tag.start(), []))
            self.levels[-1][1].append(tag[0])
            if tag[0].endswith(b">"):
                offset, parts = self.levels.pop()
                if self.levels:
                    yield _parse_class_fragment(
                        offset, b"".join(parts), self.prolog, self.prefixes(consumed)
                    )
                else:
                    self.ended.append(
                        (offset, b"".join(parts), self.prefixes(consumed))
                    )
                    self.levels.append((self.start + tag.start(), []))
                self.levels[-1][1].append(_STAND_IN)
        self.levels[-1][1].append(self.text[consumed:])

    def fragments(self) -> Iterator[tuple]:
        """Yield the remaining text by nesting level, relative to the start of the split.

        Call this only after :meth:`classes` is exhausted.
        """
        for index, (offset, text, prefixes) in enumerate(self.ended):
            yield -index, offset, False, True, text, prefixes
        for index, (offset, parts) in enumerate(self.levels):
            yield index - len(
                self.ended
            ), offset, index > 0, False, _collapse_placeholders(parts), None


def _collapse_placeholders(parts: list[bytes]) -> bytes:
    return re.sub(rb"(?:%b\s*)++" % _STAND_IN, _STAND_IN, b"".join(parts))


def salvage_text(document: bytes, root: int = 0) -> Iterator[tuple]:
    """Yield each class's offset, raw XML (if malformed) and fields from an in-memory document."""
    extractor = _ClassExtractor(document[root:], root, document[:root])
    yield from extractor.classes()
    for offset, parts in extractor.levels[1:]:
        yield offset, _collapse_placeholders(parts).decode(errors="replace"), *NO_FIELDS


def _scan_byte_range(stream: BinaryIO, start: int, stop: int) -> dict:
    text = read_range(stream, start, stop)
    read_lookahead = functools.cache(
        lambda: read_range(stream, stop, stop + _LONGEST_SECTION)
    )
    final_states = [
        _mask_sections(text, state, read_lookahead)[1]
        for state in markup.SCANNER_STATES
    ]
    return {"states": final_states, "prefixes": list(set(_DECLARATION.findall(text)))}


def _find_split_points(
    summaries: Iterable[tuple[int, dict]],
) -> Iterator[tuple[int, list[bytes]]]:
    state, prefixes = markup.OUTSIDE_SECTION, set()
    for start, summary in summaries:
        if not state:
            yield start, list(prefixes)
        state = summary["states"][markup.SCANNER_STATES.index(state)]
        prefixes.update(summary["prefixes"])


def _salvage_split(file_no, uri, root, start, stop, prefixes) -> Iterator[tuple]:
    with open_bytes(uri) as stream:
        prolog = stream.read(root)
        extractor = _ClassExtractor(
            read_range(stream, start, stop), start, prolog, prefixes
        )
    yield from ((file_no, *result, None, None, None) for result in extractor.classes())
    unmatched_tag_counts = len(extractor.ended), len(extractor.levels) - 1
    yield file_no, start, None, *NO_FIELDS, *unmatched_tag_counts, list(
        extractor.fragments()
    )


def _parse_joined_fragments(file_no, uri, root, start, fragments) -> Iterator[tuple]:
    text = b"".join(fragment["text"] for fragment in fragments)
    last_fragment = fragments[-1]
    if not last_fragment["closes"]:
        yield file_no, start, text.decode(errors="replace"), *NO_FIELDS
        return
    with open_bytes(uri) as stream:
        yield file_no, *_parse_class_fragment(
            start, text, stream.read(root), last_fragment["prefixes"]
        )


def _collect_cross_split_fragments(split_fragments: DataFrame) -> DataFrame:
    """Group the ``fragments`` of each class left open by its split, keyed by the class ``start``.

    Each split's ``opens`` and ``ends`` counts identify the nesting levels with an open class that
    is closed later. Only text at those levels is collected, not text that merely follows a
    truncated class.
    """
    preceding_window, following_window = (
        Window.partitionBy("file_no")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("start"), desc("start"))
    )
    min_level = F.min(col("base") - col("ends"))
    levels = (
        split_fragments.select("file_no", "start", "ends", "opens")
        .withColumn(
            "base", coalesce(F.sum(expr("opens - ends")).over(preceding_window), lit(0))
        )
        .withColumn("lowest_before", least(min_level.over(preceding_window), lit(0)))
        .withColumn("lowest_after", min_level.over(following_window))
    )
    level_window = Window.partitionBy("file_no", "level").orderBy("at")
    fragment = struct("at", "closes", "text", "prefixes")
    return (
        split_fragments.select("file_no", "start", inline("fragments"))
        .join(levels.drop("ends", "opens"), ["file_no", "start"])
        .withColumn("level", col("base") + col("level"))
        .where("opens OR level > lowest_before AND (closes OR level > lowest_after)")
        .withColumn("start", F.max(when(col("opens"), col("at"))).over(level_window))
        .groupBy("file_no", "start")
        .agg(sort_array(collect_list(fragment)).alias("fragments"))
    )


def salvage_large_files(files: Files) -> DataFrame:
    """Return ``SALVAGED`` rows for multi-range documents, reading each one in parallel."""
    summary_type = "struct<states: array<binary>, prefixes: array<binary>>"
    splits = files.cut(
        markup.CLASS_START,
        _scan_byte_range,
        summary_type,
        _find_split_points,
        "array<binary>",
        col("root"),
    )
    splits = splits.select("file_no", "uri", "root", "start", "stop", "context")
    split_results = materialize(
        flat_map(splits, _salvage_split, f"{SALVAGED}, {_LEFTOVERS}")
    )
    joined = _collect_cross_split_fragments(
        split_results.where("ends IS NOT NULL")
    ).join(files.table, "file_no")
    joined = joined.select("file_no", "uri", "root", "start", "fragments")
    cross_split_classes = flat_map(joined, _parse_joined_fragments, SALVAGED)
    return (
        split_results.where("ends IS NULL")
        .select(*cross_split_classes.columns)
        .union(cross_split_classes)
    )
