"""Tests for file readers and writers. All data, including malformed input, is synthetic."""

import hashlib
import random
from unittest import mock

import pytest

from taxolink.schemas import PREDICTION_SCHEMA, SchemaError
from taxolink.sources import class_files, delimited, deliveries, files, salvage
from taxolink.sources.class_files import read_classes
from taxolink.sources.mappings import read_mappings
from taxolink.sources.prediction_files import read_predictions
from taxolink.sources.runs import PREDICTIONS, RunStore
from taxolink.sources.tables import Tables
from taxolink.sources.tabulation import read_tabulation, write_tabulation
from tests import brute_force as slow
from tests.odd_tables import (
    BOM,
    MAPPING_HEADER,
    PREDICTION_HEADER,
    TABULATION_HEADER,
    class_xml,
    build_xml_document,
)
from tests.support import (
    assert_same_rows,
    configured,
    records,
    make_run_df,
    collect_tuples,
)


def generate_edge_case_texts(count, alphabet):
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_reads_large_document_across_splits(spark, tmp_path):
    content = build_xml_document(
        *(class_xml(f"{n:05d}", f"Title &amp; {n}") for n in range(2000))
    )
    (tmp_path / "classes.xml").write_bytes(content)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        concepts, rejected = read_classes(spark, tmp_path / "classes.xml")
    assert concepts.select("row_no").distinct().count() == 2000
    assert_same_rows(
        records(concepts.drop("row_no")), slow.parse_document_concepts(content)
    )
    assert rejected.isEmpty()


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
def test_reads_utf16_document_across_splits(spark, tmp_path, encoding):
    # In either byte order, the encoded title contains a start tag misaligned by one byte.
    title = "😀\u0100\u3c00\u4300\u6c00\u6100\u7300\u7300\u0100"
    valid_classes = [class_xml(f"{n:03d}", title) for n in range(500)]
    text = build_xml_document(
        *valid_classes, class_xml("bad", "HALF"), encoding="UTF-16"
    ).decode("utf-16")
    content = (BOM + text.replace("HALF", "\ud800")).encode(encoding, "surrogatepass")
    (tmp_path / "wide 100%.xml").write_bytes(content)
    (tmp_path / "narrow [1].xml").write_bytes(
        build_xml_document(class_xml("N", "n"), "<open>")
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        with mock.patch.object(
            class_files, "flat_map", wraps=class_files.flat_map
        ) as flat_map_spy:
            concepts, rejected = read_classes(spark, tmp_path)
    splits = collect_tuples(flat_map_spy.call_args.args[0], "start", "stop")
    assert max(stop - start for start, stop in splits) < 11_000
    expected = [(f"{n:03d}", title) for n in range(500)]
    assert collect_tuples(concepts, "code", "title") == [*expected, ("N", "n")]
    rejections = [
        (*file.rsplit("/", 1), bool(xml)) for file, xml in collect_tuples(rejected)
    ]
    assert rejections[1:] == [
        (rejections[0][0], "wide 100%.xml", has_xml) for has_xml in (False, True)
    ]


@pytest.mark.parametrize("flaw", ["", "<Note>a & b</Note>", "</Class>"])
def test_validates_elements_between_classes_within_each_split(spark, tmp_path, flaw):
    notes = '<Note sign="/>"><Line/>a &amp; b</Note> and ' * 40
    inner = class_xml("inner", "i") * 60
    rows = [
        class_xml(f"{n:02d}", "t", inner=inner * (n == 50)) + notes for n in range(100)
    ]
    (tmp_path / "classes.xml").write_bytes(
        build_xml_document(*rows[:9], flaw, *rows[9:])
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        with mock.patch.object(
            salvage, "flat_map", wraps=salvage.flat_map
        ) as flat_map_spy:
            concepts, rejected = read_classes(spark, tmp_path)
    assert flat_map_spy.called == bool(flaw)
    salvage_rows = records(flat_map_spy.call_args.args[0]) if flaw else []
    assert (
        sum(
            len(fragment["text"])
            for row in salvage_rows
            for fragment in row["fragments"]
        )
        < 10_000
    )
    expected = [(f"{n:02d}", "t") for n in range(100)] + [("inner", "i")] * 60
    assert collect_tuples(concepts, "code", "title") == expected
    assert collect_tuples(rejected, "class_xml") == [(None,)] * bool(flaw)


def test_handles_xml_comments_nesting_entities_and_encodings(spark, tmp_path):
    hidden = class_xml("hidden", "x")
    documents = {
        "with space 100%.xml": build_xml_document(
            class_xml("A", "a"), f"<!-- {hidden} {hidden} -->"
        ),
        "nested.xml": build_xml_document(
            class_xml("B", "b", inner=class_xml("C", "c"))
        ),
        "entity.xml": f'<!DOCTYPE r [<!ENTITY d "dee">]><r>{class_xml("D", "&d;")}</r>'.encode(),
        "latin.xml": build_xml_document(class_xml("E", "é"), encoding="ISO-8859-1"),
        "wide.xml": build_xml_document(class_xml("F", "f"), encoding="UTF-16"),
        "marked.xml": BOM.encode() + build_xml_document(class_xml("G", "g")),
    }
    for name, content in documents.items():
        (tmp_path / name).write_bytes(content)
    concepts, rejected = read_classes(spark, tmp_path)
    titles = dict(zip("ABCDEFG", ["a", "b", "c", "dee", "é", "f", "g"]))
    assert collect_tuples(concepts, "code", "title") == list(titles.items())
    assert rejected.isEmpty()


def test_rejects_only_malformed_classes(spark, tmp_path):
    truncated = class_xml("B", "cut off")[:-25]
    content = build_xml_document(
        class_xml("A", "a"), truncated, class_xml("C", "c"), class_xml("D", "BYTE")
    )
    (tmp_path / "classes.xml").write_bytes(content.replace(b"BYTE", b"\xff"))
    concepts, rejected = read_classes(spark, tmp_path)
    assert collect_tuples(concepts, "code") == [("A",), ("C",)]
    rejected_prefixes = [
        text and text[:15] for (text,) in collect_tuples(rejected, "class_xml")
    ]
    assert rejected_prefixes == [None, truncated[:15], '<Class code="D"']


@pytest.mark.parametrize("split_bytes", ["60", "700", "128m"])
def test_rejects_only_malformed_classes_among_comments_and_nesting(
    spark, tmp_path, split_bytes
):
    hidden = class_xml("hidden", "x") * 3
    children = (
        class_xml("inner", "i") + class_xml("bad inner", "<") + class_xml("twin", "t")
    )
    content = build_xml_document(
        '<Class code="cut early"><!-- never closed <![CDATA[ nor this',
        class_xml("A", "a"),
        f"<!-- {hidden} <![CDATA[ {hidden} -->",
        class_xml("outer", "o", inner=children),
        class_xml("bad", "a & b"),
        class_xml("quoting", f"<![CDATA[q <!-- {hidden}]]><!-- {hidden} -->!"),
        '<Class code="cut"><Rubric><Label><![CDATA[never closed',
        '<Class code="empty"/>',
        class_xml("Z", "z"),
    )
    (tmp_path / "classes.xml").write_bytes(content)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        concepts, rejected = read_classes(spark, tmp_path)
    cdata_title = f"q <!-- {hidden}!"
    titles = dict(
        A="a", Z="z", empty="", inner="i", outer="o", quoting=cdata_title, twin="t"
    )
    assert collect_tuples(concepts, "code", "title") == list(titles.items())
    rejected_codes = [
        text and text.split('"')[1] for (text,) in collect_tuples(rejected, "class_xml")
    ]
    assert rejected_codes == [None, "bad inner", "bad", "cut early", "cut"]


def test_reports_truncated_and_non_xml_files(spark, tmp_path):
    (tmp_path / "early.xml").write_bytes(
        build_xml_document(class_xml("A", "a")).replace(b"</ClaML>", b"")
    )
    (tmp_path / "other.xml").write_text("Code\tTitle")
    (tmp_path / "empty.xml").write_bytes(build_xml_document())
    concepts, rejected = read_classes(spark, tmp_path)
    assert collect_tuples(concepts, "code") == [("A",)]
    assert [file[-9:] for file, _ in collect_tuples(rejected)] == [
        "early.xml",
        "other.xml",
    ]


def test_resolves_tabulation_columns_by_header_name(spark, tmp_path):
    header = "\t".join(["Remark", *reversed(TABULATION_HEADER.split("\t"))])
    lines = [header, 'NA\tTrue\tl\tf\tp\tcategory\t"- - a ""q""\tb"\t01', "", "x\ttrue"]
    (tmp_path / "t.txt").write_bytes((BOM + "\r\n".join(lines)).encode())
    for split_bytes in ("128m", "7"):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            tabulation_df = read_tabulation(spark, tmp_path / "t.txt")
        expected = [("", "", None), ("01", 'a "q"\tb', True)]
        assert collect_tuples(tabulation_df, "code", "title", "is_residual") == expected


def test_tabulation_round_trip(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    write_tabulation(tables.read("target_tabulation"), tmp_path / "out")
    reloaded_df = read_tabulation(spark, tmp_path / "out")
    assert collect_tuples(reloaded_df.drop("row_no")) == collect_tuples(
        tables.targets.drop("row_no")
    )


def test_schema_error_names_missing_column(spark, tmp_path):
    (tmp_path / "t.txt").write_text(TABULATION_HEADER.replace("Title", "title"))
    with pytest.raises(SchemaError, match="Title"):
        read_tabulation(spark, tmp_path / "t.txt")


@pytest.mark.parametrize(
    ("name", "header"),
    [
        ("map_single.txt", MAPPING_HEADER),
        ("map_multiple.txt", MAPPING_HEADER),
        ("10To11MapToOneCategory.txt", "icd10Code\ticd11Code\ticd10Title\ticd11Title"),
    ],
)
def test_requires_at_least_one_mapping_file(spark, tmp_path, name, header):
    with pytest.raises(FileNotFoundError):
        read_mappings(spark, tmp_path)
    (tmp_path / name).write_text(f"{header}\n01\tNA\tOld\t\n")
    columns = "source_code", "target_code", "source_title", "target_title"
    assert collect_tuples(read_mappings(spark, tmp_path), *columns) == [
        ("01", "NA", "Old", "")
    ]


def split_csv_records(text):
    return delimited.split_records(text.encode(), ",").to_pylist()


def test_record_splitting_matches_standard_csv():
    for text in generate_edge_case_texts(3000, [*'a,""\n\\ ', "\r\n"]):
        assert split_csv_records(text) == slow.split_records(text.encode(), ",")


def test_bare_carriage_return_does_not_terminate_record():
    assert split_csv_records('a\rb,"c\r"\r\n\r\r\nd') == [
        ["a\rb", "c\r"],
        ["\r"],
        ["d"],
    ]


def test_very_long_fields_and_records():
    (fields,) = split_csv_records('"' + 'a""\n' * 200_000 + '",' + "b," * 100_000)
    assert (fields[0], len(fields)) == ('a"\n' * 200_000, 100_002)


def test_fingerprints_cover_every_file_and_skip_missing_paths(spark, tmp_path):
    contents = {"a.txt": b"hello world", "deep/er/_b": b"other", "deep/empty": b""}
    files_df = spark.createDataFrame(
        contents.items(), "file_path string, file_bytes binary"
    )
    files.write_files(files_df, tmp_path / "a folder")
    fingerprints_df = files.fingerprint_files(
        spark, [tmp_path / "a folder", tmp_path / "absent"]
    )
    digests = {
        path: hashlib.sha256(content).hexdigest() for path, content in contents.items()
    }
    assert dict(collect_tuples(fingerprints_df, "file_path", "sha256")) == digests
    inputs = {"one": tmp_path / "a folder/a.txt", "all": tmp_path / "a folder"}
    input_digests = dict(
        collect_tuples(
            files.compute_input_digests(
                files.list_data_files(spark, inputs), inputs
            ).table
        )
    )
    assert input_digests == {"one": digests["a.txt"], "all/a.txt": digests["a.txt"]}
    assert files.fingerprint_files(spark, [tmp_path / "absent"]).isEmpty()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../escaped", b"x")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        files.write_files(files_df, tmp_path / "inbox")
    assert not (tmp_path / "escaped").exists()


def test_reports_rejected_files_and_records(spark, odd_dir):
    files_df = Tables(spark, odd_dir).delivered_files
    inputs = deliveries.DeliveredInputs.read(files_df)
    assert collect_tuples(inputs.sources().rejected) == [
        ("broken/classes.xml", "malformed")
    ]
    assert collect_tuples(inputs.targets().rejected) == [
        ("broken/tabulation.txt", "bad_encoding")
    ]
    assert collect_tuples(inputs.mappings().rejected) == [
        ("bare",),
        ("broken",),
        ("no map",),
        ("stray",),
    ]
    rejected = deliveries.read_delivered_predictions(files_df).rejected
    reasons = [(None, "bad_encoding"), *((n, "bad_value") for n in range(3, 10))]
    assert collect_tuples(rejected, "row_no", "reason") == [
        *reasons,
        (10, "field_count"),
        (11, "field_count"),
    ]


@pytest.fixture(params=["128m", "300k"])
def either_split_size(spark, request):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("either_split_size")
def test_multi_buffer_files_are_read_in_full_or_rejected_on_invalid_last_byte(
    spark, tmp_path
):
    numbers, padding = range(20_000), "é" * 60
    tabulation_rows = (f'{n}\t"{padding}\n{n}"' for n in numbers)
    prediction_rows = (f"{n},{padding},1,1,1,true" for n in numbers)
    contents = {
        "classes.xml": build_xml_document(
            *(class_xml(n, f"{padding}\n{n}") for n in numbers)
        ),
        "tabulation.txt": "\n".join([TABULATION_HEADER, *tabulation_rows]).encode(),
        "predictions_20260101_000000.csv": "\n".join(
            [PREDICTION_HEADER, *prediction_rows]
        ).encode(),
    }
    for delivery, suffix in (("sound", b""), ("spoiled", b"\xff")):
        (tmp_path / delivery).mkdir()
        for name, content in contents.items():
            (tmp_path / delivery / name).write_bytes(content + suffix)

    files_df = deliveries.list_delivered_files(spark, tmp_path)
    inputs = deliveries.DeliveredInputs.read(files_df)
    expected = sorted(("sound", str(n), f"{padding}\n{n}") for n in numbers)
    for concepts, rejected in (inputs.sources(), inputs.targets()):
        assert collect_tuples(concepts, "delivery", "code", "title") == expected
        assert collect_tuples(rejected, "reason") == [("bad_encoding",)]
    accepted = deliveries.read_delivered_predictions(files_df).accepted
    assert collect_tuples(accepted, "delivery", "source_code") == [
        row[:2] for row in expected
    ]


def test_run_store_round_trips_arbitrary_codes_and_scores(spark, tmp_path):
    codes = [
        "NA",
        "null",
        "00100",
        "100E5",
        *generate_edge_case_texts(2000, [*"a#,\"'\n\r\\ \t\0é", BOM]),
    ]
    rng = random.Random(1)
    rows = [
        (a, b, 1, rng.random() ** 99, rng.random(), True)
        for a, b in zip(codes, codes[::-1])
    ]
    store = RunStore(spark, tmp_path)
    store.save_run(spark.createDataFrame(rows, PREDICTION_SCHEMA), "20260101_000000")
    assert sorted(collect_tuples(store.load_predictions().drop("run_id"))) == sorted(
        rows
    )


def test_saving_existing_run_overwrites_only_that_run(spark, tmp_path):
    store = RunStore(spark, tmp_path)
    first_run = "20260101_000000"
    second_run = "20260102_000000"
    old_rows = [("A", "old", 1, 0.5)]
    store.save_runs(
        make_run_df(spark, old_rows, first_run).union(
            make_run_df(spark, old_rows, second_run)
        )
    )
    store.save_runs(make_run_df(spark, [("A", "new", 1, 0.5)], first_run))
    stored = collect_tuples(store.load_predictions(), "run_id", "target_code")
    assert stored == [(first_run, "new"), (second_run, "old")]


def test_ignores_partially_written_run(spark, tmp_path):
    store = RunStore(spark, tmp_path)
    versions = store.output("20270101_000000", PREDICTIONS)
    with pytest.raises(InterruptedError), versions.publishing() as output_dir:
        (output_dir / "part-0.csv").write_text("source_code,tar")
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        store.latest_run()
    store.save_runs(make_run_df(spark, [("A", "T", 1, 0.5)], "20260101_000000"))
    assert store.latest_run() == "20260101_000000"


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        RunStore(spark, tmp_path).save_run(make_run_df(spark, []), "../elsewhere")


def test_raises_on_swapped_prediction_columns(spark, tmp_path):
    header = "target_code,source_code,rank,score,probability,abstain"
    (tmp_path / "p.csv").write_text(f"{header}\nT,A,1,1,1,True\n")
    with pytest.raises(Exception, match="header"):
        read_predictions(spark, tmp_path / "p.csv").collect()
