"""Tests that reading a file in splits matches a single-pass parse. All data is synthetic."""

import gzip
import io
import itertools
import random
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxolink.operators.truth import ground_truth
from taxolink.sources import delimited
from taxolink.sources.class_files import read_classes
from taxolink.sources.files import list_files
from taxolink.sources.mappings import read_mappings
from taxolink.sources.prediction_files import (
    read_predictions,
    screen_predictions,
    prepare_prediction_files,
)
from taxolink.sources.tabulation import read_tabulation
from tests import brute_force as slow
from tests.odd_tables import (
    BOM,
    MAPPING_HEADER,
    PREDICTION_HEADER,
    TABULATION_HEADER,
    class_xml,
    build_xml_document,
)
from tests.support import configured, records, collect_tuples

DECOY_CLASS_XML = '<Class code="FAKE"/>'
PROLOG = f"""<?xml version="1.0"?><!-- {DECOY_CLASS_XML} --><!DOCTYPE r [
    <!ENTITY word "entity"> <!-- ]> ' --> <!ENTITY whole '<Class code="expanded"/>'>
    <!ENTITY unused '<!-- <![CDATA[ <Class code="unused">'>
    <!ATTLIST Class kind CDATA "default">]>"""


def use_split_size(spark, size):
    return configured(spark, {"spark.sql.files.maxPartitionBytes": str(size)})


def generate_xml_document(rng):
    """Generate random well-formed XML with CDATA, comments, entities, namespaces and nesting."""
    codes = itertools.count()

    def generate_section():
        opening, closing = rng.choice(
            [("<!--", "-->"), ("<![CDATA[", "]]>"), ("<?pi ", "?>")]
        )
        decoys = [
            DECOY_CLASS_XML,
            "<Class>",
            "</Class>",
            "<G>",
            "<![CDATA[",
            "]]>",
            "<?",
            "?>",
            "'",
            "&",
        ]
        decoys += ["<!--", "-->"] * (closing != "-->")
        body = rng.choices(
            [decoy for decoy in decoys if decoy != closing], k=rng.randrange(6)
        )
        return f"{opening}{' '.join(body)}{closing}"

    def generate_content(depth, prefix_bound):
        return "".join(
            generate_node(depth, prefix_bound) for _ in range(rng.randrange(5))
        )

    def generate_node(depth, prefix_bound):
        if not depth or rng.random() < 0.25:
            return rng.choice(
                [
                    generate_section(),
                    generate_section(),
                    "é\r\n",
                    "&word;",
                    "&whole;",
                    "a > b",
                ]
            )
        xmlns = rng.choice(
            ["", "", "", "", "", ' xmlns:x="u"', ' xmlns="d"', " xmlns=''"]
        )
        prefix_bound = prefix_bound or "xmlns:x" in xmlns
        tags = (
            ["Class"] * 5 + ["Rubric"] * 3 + ["SuperClass", "Label", "G", "ClassKind"]
        )
        tag = rng.choice(tags + ["x:Class", "x:i"] * prefix_bound)
        kind = rng.choice(["", ' kind="preferred"', "\nkind='inclusion'", ' kind="/>"'])
        code = f' code="{next(codes)}"' * (rng.random() < 0.8)
        inner = generate_content(depth - 1, prefix_bound)
        if tag == "Rubric":
            inner = inner.join(
                f"<Label>{generate_content(0, prefix_bound)}</Label>" for _ in range(2)
            )
        return f"<{tag}{xmlns}{kind}{code}" + (f">{inner}</{tag} >" if inner else "/>")

    return f"{BOM * rng.randrange(2)}{PROLOG}<r>{generate_content(5, False)}{generate_content(5, False)}</r><!---->"


def parse_whole_document(text):
    for element in ElementTree.fromstring(text.encode()).iterfind(".//Class"):
        parents = [parent.get("code") for parent in element.findall("SuperClass")]
        labels = (
            next(
                filter(
                    None, (rubric.findtext("Label") for rubric in element.findall(path))
                ),
                None,
            )
            for path in ("Rubric[@kind='preferred']", "Rubric[@kind='inclusion']")
        )
        yield element.get("code"), element.get("kind"), (parents or [None])[
            0
        ], *labels, None


@pytest.mark.parametrize("split_bytes", [40, "128m"])
def test_namespaces_and_cdata_parse_identically_in_malformed_files(
    spark, tmp_path, split_bytes
):
    cdata_title = f"write {DECOY_CLASS_XML} inside <![CDATA[ here"
    namespaced_group = f'<G xmlns:x="u">{class_xml("B", "b<x:i/>")}</G>'
    valid_elements = class_xml("A", f"<![CDATA[{cdata_title}]]>"), namespaced_group
    malformed_elements = '<Class code="cut"><Rubric>', class_xml("unbound", "<y:i/>")
    (tmp_path / "sound.xml.gz").write_bytes(
        gzip.compress(build_xml_document(*valid_elements))
    )
    (tmp_path / "damaged.xml").write_bytes(
        build_xml_document(*malformed_elements, *valid_elements)
    )
    with use_split_size(spark, split_bytes):
        concepts, rejected = read_classes(spark, tmp_path)
    assert (
        collect_tuples(concepts, "code", "title")
        == [("A", cdata_title)] * 2 + [("B", "b")] * 2
    )
    rejections = [
        (file[-11:], text and text.split('"')[1])
        for file, text in collect_tuples(rejected)
    ]
    assert rejections == [("damaged.xml", code) for code in (None, "cut", "unbound")]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from([*'a,"""\n\n', "\r\n"]), max_size=30), st.randoms())
def test_finds_record_boundaries_for_arbitrary_byte_ranges(tokens, rng):
    data = "".join(tokens).encode()
    line_feeds = [
        offset for offset, byte in enumerate(data) if offset and byte == ord("\n")
    ]
    bounds = [0, *(offset for offset in line_feeds if rng.random() < 0.7), len(data)]
    summaries = [
        (start, delimited.summarize_quote_states(io.BytesIO(data), start, stop, ","))
        for start, stop in itertools.pairwise(bounds)
    ]
    parsed = []
    boundaries = [*delimited.record_borders(summaries), (len(data), None)]
    for (start, records_before), (stop, _) in itertools.pairwise(boundaries):
        assert records_before == len(parsed)
        parsed += delimited.split_records(data[start:stop], ",").to_pylist()
    assert parsed == slow.split_records(data, ",")


def generate_edge_case_field(rng, separator):
    decoy_record = separator.join("abcdef")
    quoted = f'"{rng.randrange(99)}\n{decoy_record}\r\n""\n\n{decoy_record}"'
    simple_fields = '5" disc', 'a""', '""', "", "é", f"x{rng.random()}"
    return rng.choice([quoted, quoted + " tail", *simple_fields])


def write_delimited_file(path, header, rows, separator):
    line_endings = itertools.cycle(["\n", "\r\n", "\n\n", "\n"])
    content = (
        BOM + header + "".join(next(line_endings) + separator.join(row) for row in rows)
    )
    path.write_bytes(content.encode())
    return slow.split_records(content.encode(), separator)[1:]


@pytest.mark.parametrize("split_bytes", [300, "128m"])
def test_tabulation_preserves_rows_and_order(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    rows = [
        [generate_edge_case_field(rng, "\t") for _ in range(rng.randrange(9))]
        for _ in range(1_500)
    ]
    write_delimited_file(tmp_path / "t.txt", TABULATION_HEADER, rows, "\t")
    with use_split_size(spark, split_bytes):
        tabulation_df = read_tabulation(spark, tmp_path / "t.txt")
    fields = slow.extract_required_fields(
        "tabulation.txt", (tmp_path / "t.txt").read_bytes()
    )
    expected = [
        {"row_no": n} | slow.build_target_concept(*row)
        for n, row in enumerate(fields, 1)
    ]
    assert records(tabulation_df.orderBy("row_no")) == expected
    num_partitions = tabulation_df.selectExpr("spark_partition_id()").distinct().count()
    assert (num_partitions > 1) == (split_bytes == 300)


def test_deduplication_keeps_first_row_per_pair_across_splits_and_files(
    spark, tmp_path
):
    rng, expected = random.Random(2), {}
    (tmp_path / "map_multiple.txt").mkdir()
    for name in ("map_single.txt", "map_multiple.txt/1", "map_multiple.txt/2"):
        pairs = (map(str, divmod(rng.randrange(900), 30)) for _ in range(600))
        rows = [
            [*pair, f"{name} {n}", generate_edge_case_field(rng, "\t")]
            for n, pair in enumerate(pairs)
        ]
        for row in write_delimited_file(tmp_path / name, MAPPING_HEADER, rows, "\t"):
            expected.setdefault(tuple(row[:2]), tuple(row))
    with use_split_size(spark, 500):
        truth_df = ground_truth(read_mappings(spark, tmp_path))
    assert collect_tuples(truth_df.drop("origin")) == sorted(expected.values())


@pytest.mark.parametrize("split_bytes", [400, "128m"])
def test_rejected_predictions_keep_record_numbers(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    ranks = [str(n) if n % 97 else "first" for n in range(1, 1_500)]
    rows = [
        [generate_edge_case_field(rng, ","), "T", rank, "0.5", "1e-3", "False"]
        for rank in ranks
    ]
    parsed = write_delimited_file(tmp_path / "p.csv", PREDICTION_HEADER, rows, ",")
    with use_split_size(spark, split_bytes):
        accepted, rejected = screen_predictions(
            prepare_prediction_files(list_files(spark, [tmp_path])), []
        )
    expected = sorted((int(row[2]), row[0]) for row in parsed if row[2] != "first")
    assert collect_tuples(accepted, "rank", "source_code") == expected
    assert collect_tuples(rejected, "row_no", "fields") == [
        (n, parsed[n - 1]) for n in range(97, 1_500, 97)
    ]


def test_strict_readers_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "p.csv").write_text(f"{PREDICTION_HEADER}\nA,T,1,1,1,True\nA,T,1,1,1\n")
    with pytest.raises(Exception, match="field_count in record 2 of .*p.csv"):
        read_predictions(spark, tmp_path / "p.csv").count()
    (tmp_path / "t.txt").write_bytes(
        f"{TABULATION_HEADER}\nA\tFièvre".encode("latin-1")
    )
    with pytest.raises(Exception, match="t.txt is not valid UTF-8"):
        read_tabulation(spark, tmp_path / "t.txt").collect()
