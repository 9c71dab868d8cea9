"""Find the split points of a large XML document and the tags that are open at each one.

This module does not validate documents. Each split is wrapped in its enclosing tags and passed
to the XML parser, which would reject a split with an incorrect boundary.
"""

import codecs
import contextlib
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from xml.parsers import expat

from taxolink.sources.ranges import read_range

CLASS_START = b"<Class"
# Delimiters of the sections in which tags are plain text: comments, CDATA, processing instructions.
SECTION_DELIMITERS = {b"<!--": b"-->", b"<![CDATA[": b"]]>", b"<?": b"?>"}
# The scanner state is either OUTSIDE_SECTION or the opening delimiter of the current section.
OUTSIDE_SECTION = b""
SCANNER_STATES = [OUTSIDE_SECTION, *SECTION_DELIMITERS]

OPEN_TAGS_TYPE = "array<struct<at: long, tag: binary>>"
NESTING_TYPE = f"array<struct<inside: binary, ends: long, starts: {OPEN_TAGS_TYPE}>>"

_SECTION_START = re.compile(b"|".join(map(re.escape, SECTION_DELIMITERS)))
_TAG = re.compile(rb"""<(?:[^"'<>]++|"[^"<]*+"|'[^'<]*+')++>""")
_MAX_SPLIT_DEPTH = 1_000


def declared_encoding(head: bytes) -> str:
    """Detect the encoding from a file's first bytes, defaulting to ``utf-8``."""
    if head.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    if bomless_encoding := {b"<\0": "utf-16-le", b"\0<": "utf-16-be"}.get(head[:2]):
        return bomless_encoding
    if declaration := re.match(rb"""<\?xml\s[^>]*encoding\s*=\s*["']([\w.-]+)""", head):
        with contextlib.suppress(LookupError, UnicodeError):
            encoding = codecs.lookup(declaration[1].decode()).name
            if b"<?xml ".decode(encoding) == "<?xml ":
                return encoding
    return "utf-8"


def root_offset(stream: BinaryIO) -> int:
    """Return the byte offset of a UTF-8 document's root element, or 0 if the parser finds none."""
    parser, offsets = expat.ParserCreate("utf-8"), []
    parser.StartElementHandler = lambda *_: offsets.append(parser.CurrentByteIndex)
    with contextlib.suppress(expat.ExpatError):
        while not offsets:
            parser.Parse(block := stream.read(1 << 10), not block)
    return offsets[0] if offsets else 0


def mask_sections(
    text: bytes,
    state: bytes,
    opens_section: Callable[[bytes, int], bool] = lambda mark, body: True,
) -> tuple[bytes, bytes]:
    """Replace all sections with spaces, starting in ``state``; return the text and final state.

    ``opens_section`` receives an opening delimiter and the offset of the section body, and can
    return false to ignore that delimiter.
    """
    parts, consumed, pos = [], 0, 0
    while True:
        if state:
            if (end := text.find(SECTION_DELIMITERS[state], pos)) < 0:
                return b"".join(parts).ljust(len(text)), state
            pos = end + len(SECTION_DELIMITERS[state])
            parts.append(b" " * (pos - consumed))
            consumed, state = pos, OUTSIDE_SECTION
        if not (match := _SECTION_START.search(text, pos)):
            return b"".join([*parts, text[consumed:]]), OUTSIDE_SECTION
        if opens_section(match[0], pos := match.end()):
            parts.append(text[consumed : match.start()])
            consumed, state = match.start(), match[0]


def nesting(stream: BinaryIO, start: int, stop: int) -> list[dict]:
    """Return a byte range's final state and unmatched tags for each possible initial state."""
    text = read_range(stream, start, stop)
    transitions = []
    for state in SCANNER_STATES:
        (masked, final_state), unmatched_ends, tag_stack = (
            mask_sections(text, state),
            0,
            [],
        )
        for tag in _TAG.finditer(masked):
            if tag[0].startswith(b"</"):
                unmatched_ends += not tag_stack
                del tag_stack[-1:]
            elif not tag[0].endswith(b"/>"):
                tag_stack.append(tag)
        open_tags = [
            {"at": start + tag.start(), "tag": tag[0]}
            for tag in tag_stack[: _MAX_SPLIT_DEPTH + 1]
        ]
        transitions.append(
            {"inside": final_state, "ends": unmatched_ends, "starts": open_tags}
        )
    return transitions


def end_tag(opened: dict) -> bytes:
    """Return the end tag for an open element."""
    return b"</%b>" % re.match(rb"<([^\s>]*)", opened["tag"])[1]


def cuts(
    summaries: Iterable[tuple[int, list[dict]]],
) -> Iterator[tuple[int, list[dict]]]:
    """Yield the range starts within the root element as split points, each with its open tags.

    Never splits inside a section, or inside a rubric, where only the first label may be used.
    """
    state, open_tags = OUTSIDE_SECTION, []
    for index, (start, transitions) in enumerate(summaries):
        if not index or (
            open_tags and not state and b"</Rubric>" not in map(end_tag, open_tags)
        ):
            yield start, open_tags
        transition = transitions[SCANNER_STATES.index(state)]
        open_tags = (
            open_tags[: max(len(open_tags) - transition["ends"], 0)]
            + transition["starts"]
        )
        state = transition["inside"]
        if len(open_tags) > _MAX_SPLIT_DEPTH:
            return
