"""Tests for release ingestion from ZIP archives, using synthetic valid and corrupt files."""

import hashlib
import json
import zipfile

import pytest

from taxolink import cli
from taxolink.jobs.archives import Release, ingest_release
from taxolink.operators import evaluation
from taxolink.operators.matching import match_concepts
from tests.odd_tables import (
    MAPPING_HEADER,
    TABULATION_HEADER,
    class_xml,
    build_xml_document,
)
from tests.support import collect_tuples

FILES = {
    "../en/classes.xml": build_xml_document(
        class_xml("A", "Marsh fever", inner=class_xml("B", "Arm"))
    ),
    "tabulation.txt": f'{TABULATION_HEADER}\n1\t"-Marsh\tfever"\tcategory\t\tu\n2\tArm\tblock\tu\n',
    "map_multiple.txt": f'{MAPPING_HEADER}\nA\t1\t"Marsh ""fever""\r\n"\t\n',
    "readme.txt": "Not a table",
}


def write_archive(directory, files=FILES, spoil=bytes, listed=None):
    """Write a ZIP archive and its checksum file, and return ([archive path], checksum path).

    ``spoil`` transforms the archive's bytes before hashing; ``listed`` overrides its checksum.
    """
    with zipfile.ZipFile(archive := directory / "release.zip", "w") as zip_file:
        for name, content in files.items():
            zip_file.writestr(name, content)
    archive.write_bytes(spoil(archive.read_bytes()))
    digest = listed or hashlib.sha256(archive.read_bytes()).hexdigest().upper()
    (directory / "sums").write_text(
        f"{'0' * 64}  other.zip\n{digest} *downloads/release.zip\n"
    )
    return [archive], directory / "sums"


def test_ingested_release_records_provenance_and_can_be_matched(
    spark, tmp_path, capsys
):
    (archive,), checksum_path = write_archive(tmp_path)
    options = (
        "--digests",
        checksum_path,
        "--output",
        tmp_path / "out",
        "--source-version",
        "r1",
    )
    cli.main([*map(str, ("ingest", archive, *options, "--target-version", "r2"))])
    expected_counts = {"classes.xml": 2, "map_multiple.txt": 1, "tabulation.txt": 2}
    assert json.loads(capsys.readouterr().out) == expected_counts

    release = Release(spark, tmp_path / "out")
    digest = hashlib.sha256(archive.read_bytes())
    assert collect_tuples(release.records()) == [
        ("classes.xml", 1, "A", "Marsh fever", None),
        ("classes.xml", 2, "B", "Arm", None),
        ("map_multiple.txt", 1, "A", 'Marsh "fever"\r\n', "1"),
        ("tabulation.txt", 1, "1", "Marsh\tfever", None),
        ("tabulation.txt", 2, "2", "Arm", "1"),
    ]
    for concepts_df, version in ((release.sources(), "r1"), (release.targets(), "r2")):
        assert (
            collect_tuples(concepts_df, "version", "archive_sha256")
            == [(version, digest.hexdigest())] * 2
        )
    predictions_df = match_concepts(release.sources(), release.targets())
    evaluated_df = evaluation.evaluate_lists(predictions_df, release.mapping(), by=())
    assert collect_tuples(evaluated_df, "source_code", "is_matched") == [
        ("A", True),
        ("B", False),
    ]


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ({"listed": "f" * 64}, "not the listed one"),
        ({"spoil": lambda content: content[:-30]}, "damaged"),
        (
            {"spoil": lambda content: content.replace(b"Not a table", b"Not a fable")},
            "damaged",
        ),
        (
            {"files": {"tabulation.txt": TABULATION_HEADER}},
            "no archive holds classes.xml",
        ),
        (
            {"files": FILES | {"fr/classes.xml": build_xml_document()}},
            "classes.xml 2 times",
        ),
        (
            {"files": FILES | {"../en/classes.xml": build_xml_document("<open>")}},
            "not well-formed",
        ),
        ({"files": FILES | {"tabulation.txt": ""}}, "lacks the columns"),
        ({"files": FILES | {"map_single.txt": "sourceCode\n"}}, "lacks the columns"),
    ],
)
def test_rejects_invalid_release_before_writing_output(
    spark, tmp_path, flaw, complaint
):
    with pytest.raises((ValueError, FileNotFoundError), match=complaint):
        ingest_release(
            spark, *write_archive(tmp_path, **flaw), "r1", "r2", tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_rejects_missing_archive(spark, tmp_path):
    archives, checksum_path = write_archive(tmp_path)
    with pytest.raises(FileNotFoundError, match="other.zip"):
        ingest_release(
            spark,
            [*archives, tmp_path / "other.zip"],
            checksum_path,
            "r1",
            "r2",
            tmp_path,
        )
