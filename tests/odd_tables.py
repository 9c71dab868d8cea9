"""A small synthetic dataset of edge cases, including deliberately malformed records and files."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
TABULATION_HEADER = (
    "Code\tTitle\tClassKind\tParent\tFoundation URI\tLinearization URI\tIsResidual"
)
MAPPING_HEADER = "sourceCode\ttargetCode\tsourceTitle\ttargetTitle"
PREDICTION_HEADER = "source_code,target_code,rank,score,probability,abstain"

SOURCES = [
    ("01", "Fevers", "chapter", None),
    ("02", "Injuries", "chapter", ""),
    ("A-B", "Marsh fevers", "block", "01"),
    ("A", "Marsh fever", "category", "A-B"),
    ("A.1", " MARSH\N{NO-BREAK SPACE}\x1ffever,\tacute ", "category", "A"),
    ("A.9", "Unspecified", "category", "A"),
    ("B", "Outdated", "category", "02"),
    ("B", "Fie\N{COMBINING GRAVE ACCENT}vre des collines", "category", "A-B"),
    ("C", "Broken arm", "category", "02"),
    ("C.9", "unspecified", "category", "C"),
    ("NA", "ΟΞΥΣ ΠΥΡΕΤΟΣ İ", "category", "nowhere"),
    ("00100", "\N{MICROBE}\N{MICROBE} rash", "category", "NA"),
    ('x,"y" ', "q", "category", None),
    ("L1", "Loop lesion", "category", "L2"),
    ("L2", "Loop ulcer", "chapter", "L3"),
    ("L3", "Loop lesion of arm", "category", "L1"),
    ("L4", "Into the loop", "category", "L1"),
    ("SELF", "Own parent", "category", "SELF"),
    ("", "Marsh fever", "category", "A"),
    (None, "Broken leg", "category", None),
    ("U1", None, "category", "A"),
    ("U2", " \N{EM SPACE}", "category", "A"),
    ("K", "Wrong kind", "Category", "A"),
    ("K2", "No kind", None, "A"),
    *(
        (f"D{n}", f"Deep lesion {n}", "category", f"D{n - 1}" if n else "C")
        for n in range(70)
    ),
]

TARGETS = [
    ("", "Febrile conditions", "chapter", "", "u:1", "False"),
    ("", "Harm", "chapter", None, "u:2", ""),
    ("", "- Marsh conditions", "block", "u:1", "u:3", "False"),
    ("1A", "- - Marsh fever", "category", "u:3", "u:4", "False"),
    ("1A.1", "- - - Acute marsh fever", "category", "u:4", "u:5", "true"),
    ("1B", "- - Fièvre des collines", "category", "u:3", "u:6", None),
    ("2C", "- Broken arm", "category", "u:2", "u:7", "1"),
    ("2C", "- Broken forearm", "category", "u:2", "u:7", "False"),
    ("null", "-\t- οξυς πυρετος", "category", "u:gone", "u:8", "False"),
    (
        "00200",
        '- "Quoted"\ttitle\r\non two lines \\',
        "category",
        "u:8",
        "u:9",
        "False",
    ),
    ("", "- Broken leg", "category", "u:2", "u:10", "False"),
    (None, "\N{MICROBE}\N{MICROBE} rash", "category", "u:2", None, "False"),
    ("3L", "Loop damage", "category", "u:12", "u:11", "False"),
    ("3M", "Loop damage of arm", "category", "u:11", "u:12", "False"),
    ("3S", "Own parent", "category", "u:13", "u:13", "False"),
    ("4U", "- - -", "category", "u:2", "u:14", "False"),
    ("4V", None, None, "u:2", "u:15", "False"),
    *(
        (
            f"Z{13 - n}",
            "- Unspecified",
            "category",
            "u:7" if n % 2 else "u:4",
            "",
            "True",
        )
        for n in range(13)
    ),
    *(
        (f"5D{n}", f"Deep damage {n}", "category", f"d:{n}", f"d:{n + 1}", "")
        for n in range(20)
    ),
    ("5D", "Deep damage", "category", "u:7", "d:0", "False"),
]

MAP_SINGLE = [
    ("A", "1A", "Marsh  FEVER", "Marsh fever"),
    ("A", "1A", "A later title", "A later title"),
    ("A.1", "1A&1B", None, "Compound"),
    ("B", "1B", "Outdated", "Stale title"),
    ("C", "2C", "Broken arm " * 8, "Broken arm"),
    ("C.9", "", "Unspecified", None),
    (None, "2C", "Broken leg", "Broken arm"),
    ("L1", "3L", "Loop lesion", "Loop damage"),
    ("L3", "3M", "Loop LESION of arm", "damage, loop: of arm"),
    ("a ", "1A", "Padded lesion", "Marsh fever"),
    ("NA", "null", "NA", "null"),
    ("U1", "4U", "", ""),
    ("U1", "4V", "", ""),
    ("D3", "5D2", "Deep lesion 3", "Deep damage 2"),
]
MAP_MULTIPLE = [
    ("A", "1A", "From the second file", "From the second file"),
    ("A", "1A.1", "Marsh fever", "Acute marsh fever"),
    ("00100", "00200", 'A "quoted"\ttitle\non two lines', "\\"),
    ("D3", "5D3", "Deep lesion 3", "Deep damage 3"),
    ("D3", "5D7", "Deep lesion 3", "Deep damage 7"),
    *((f"chain{n // 2}", f"link{(n + 1) // 2}", "Chain", "Link") for n in range(60)),
]

PREDICTION_ROWS = [
    ("A", "1B", 1, 0.9, 0.5, False),
    ("A", "1B", 1, 0.9, 0.5, False),
    ("A", "1A", 2, 0.88, 0.0, False),
    ("A.1", "1B", 3, 0.7, 0.6, False),
    ("A.1", "2C", 7, 0.8, 0.4, False),
    ("B", "1B", 1, 0.005, 1.0, True),
    ("C", "", 1, 1.2, 0.75, False),
    ("C", "2C", 1, 0.4, 0.25, False),
    ("C.9", None, 1, 0.0, 0.0, True),
    ("", "2C", 1, 0.6, 1.0, False),
    (None, "1A", 1, 0.6, 1.0, False),
    ("NA", "null", 1, 1 / 3, 1.0, False),
    ('x,"y" ', " 100E5\n", 1, 1e-300, 1.0, False),
    ("U1", "1A", 1, -0.1, 1.0, True),
    ("D3", "5D5", 1, 0.5, 1.0, False),
    ("D4", "5D6", 65_535, 0.2, 0.4, False),
    ("D4", "5D4", 65_536, 0.3, 0.6, False),
    ("SELF", "3S", 1, 1.0, 1.0, False),
    *(
        ("L1", "3L" if n == 12 else f"Z{n}", n, 1 / n, 1 / 12, False)
        for n in range(1, 13)
    ),
]
RUNS = {
    "20260101_000000": PREDICTION_ROWS
    + [("K", "1A", 1, 0.5, 1.0, False), ("L4", "3L", 1, 0.5, 1.0, False)],
    "20260102_000000": PREDICTION_ROWS[1:] + PREDICTION_ROWS[4:6],
    "20260103_000000": [
        ("K", "1A", 1, 0.001, 1.0, True),
        *PREDICTION_ROWS[2:8],
        *PREDICTION_ROWS[-2:],
    ],
    "20260104_000000": PREDICTION_ROWS,
}

_BASE_MANIFEST = {
    "method": "m",
    "method_version": "07.10",
    "config": {"ngram_range": [2, 4], "top_k": 3, "abstain_threshold": 0.01},
    "input_files": {"b.txt": "22", "a.xml": "11", "a": "33"},
}
MANIFESTS = {
    "20260101_000000": json.dumps(_BASE_MANIFEST | {"stats": {"total_predictions": 5}}),
    "20260102_000000": json.dumps(_BASE_MANIFEST, sort_keys=True, indent=2),
    "20260104_000000": '{"method": null, "config": {"top_k": 1}, "input_files": {"a": "1"}}',
    "20260105_000000": "{}",
    "20260106_000000": '{"method": "cut off',
    "20260107_000000": '[{"method": "in a list"}]',
    "20260108_000000": '{"method": "followed"} by more',
    "20260109_000000": "{'method': 'single quotes'}",
    "20260110_000000": "",
}


def class_xml(code: str, *labels: str, kind: str = "category", inner: str = "") -> str:
    """Build a ClaML Class element. Labels prefixed with "+" are inclusions, others preferred."""
    rubrics = "".join(
        f'\n\t<Rubric kind="{"inclusion" if label[:1] == "+" else "preferred"}">'
        f"<Label>{label.removeprefix('+')}</Label></Rubric>"
        for label in labels
    )
    return f'<Class code="{code}" kind="{kind}">{inner}{rubrics}\n</Class>'


def build_xml_document(*classes: str, encoding: str = "UTF-8") -> bytes:
    declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
    lines = [
        declaration,
        "<ClaML><ClassKinds><ClassKind/></ClassKinds>",
        *classes,
        "</ClaML>\n",
    ]
    return "\n".join(lines).encode(encoding)


CLASSES = [
    class_xml(
        "A", " Marsh  fever", inner='<SuperClass code="A-B"/><SuperClass code="01"/>'
    ),
    class_xml(
        "A.1", "Acute &lt;i&gt; fever <Term>G01</Term> tail", inner="<SuperClass/>"
    ),
    class_xml("A.2", "<Fragment>f</Fragment> tail", "+Marsh inclusion"),
    class_xml("A.3", " ", "Later", "+Deep inclusion"),
    class_xml("A.4", "", "Second preferred &amp; used"),
    class_xml("cut", "<![CDATA[never closed")[:-30],
    class_xml("00100", "<![CDATA[a <Class > </Class> rash]]><!-- <Class/> --> more"),
    class_xml("outer", "Broken arm", inner=class_xml("inner", "Broken leg")),
    class_xml("B", "Replaced"),
    class_xml("B", "Broken hill"),
    "<Class><Rubric kind='preferred'><Label>No attributes</Label></Rubric></Class>",
    "<Class kind='category'><Rubric kind='preferred'><Label>Loop</Label></Rubric></Class>",
    '<?xml version="1.0"?>\n' + class_xml("NA", "Unspecified") + "\n",
    '<Class code="a>b" kind="category"/>',
    class_xml("junk", "Junk after") + " junk",
    class_xml("one", "Twin") + class_xml("two", "Twin"),
    f"<Other>{class_xml('wrapped', 'Wrapped')}</Other>",
    class_xml("amp", "Fish & chips"),
    "<Cla",
    "",
    None,
]

_GOOD_CLASSES = build_xml_document(
    class_xml("01", "Marsh fever", inner=class_xml("02", "Broken arm")),
    f"<!-- {class_xml('03', 'Hidden')} {class_xml('04', 'Hidden too')} -->",
    class_xml("01", "q"),
)
_GOOD_TABULATION = (
    f"{BOM}Extra\t{TABULATION_HEADER}\r\n\r\n"
    'x\t007\t"- - a ""marsh""\tfever\r\nacute"\tcategory\t\tu\tl\tTrue\tsurplus\r\n'
    'x\tNA\t- 5" broken arm\\\tcategory\n'
    "short"
).encode()
FILES = {
    "good/classes.xml": _GOOD_CLASSES,
    "good/tabulation.txt": _GOOD_TABULATION,
    "good/map_single.txt": f"{MAPPING_HEADER}\n01\t007\tFirst\n01\t007\tSecond\tx\n\t\n".encode(),
    "good/map_multiple.txt": (
        b"targetTitle\ttargetCode\tsourceCode\tsourceTitle\nt\t007\t01\ts\nt\tNA\t02"
    ),
    "good/predictions_20260101_000000.csv": "\r\n".join(
        [
            PREDICTION_HEADER,
            '01,"0,""7""",1,5e-1,.5,TRUE',
            ",,-2,+1.,0,false",
            "",
            "01,007,first,0.5,0.5,true",
            "01,007,1.0,0.5,0.5,true",
            "01,007,2147483648,0.5,0.5,true",
            "01,007,1,NaN,0.5,true",
            "01,007,1,1e999,0.5,true",
            "01,007,1,0.5d,0.5,true",
            "01,007,1,0.5,0.5,yes",
            "01,007,1,0.5,0.5,true,",
            "01,007,1",
        ]
    ).encode(),
    "good/predictions_20260102_000000.csv": b"",
    "good/predictions_latest.csv": f"{PREDICTION_HEADER}\n01,007,1,1,1,true".encode(),
    "good/metadata_20260101_000000.json": b'{"method": "own", "config": {"top_k": 2}}',
    "good/metadata_20260102_000000.json": b'{"method": "newer"}',
    "no map/predictions_20250101_000000.csv": f"{PREDICTION_HEADER}\n01,007,1,1,1,true".encode(),
    "no map/metadata_20250101_000000.json": b'{"method": "\xff"}',
    "good/_hidden": b"not empty",
    "good/packed 100%.gz": b"not really packed",
    "no map/classes.xml": _GOOD_CLASSES,
    "no map/tabulation.txt": _GOOD_TABULATION,
    "no map/map_single.txt": b"sourcecode\ttargetCode\n",
    "no map/predictions_20260101_000000.csv": (
        f"{PREDICTION_HEADER}\né,1,1,1,1,true".encode("latin-1")
    ),
    "no targets/classes.xml": _GOOD_CLASSES,
    "no targets/tabulation.txt": TABULATION_HEADER.encode(),
    "no targets/map_multiple.txt": MAPPING_HEADER.encode(),
    "bare/classes.xml": class_xml("root", "The root is no class").encode(),
    "bare/tabulation.txt": TABULATION_HEADER.encode(),
    "broken/classes.xml": _GOOD_CLASSES[:-5],
    "broken/tabulation.txt": f"{TABULATION_HEADER}\né".encode("latin-1"),
    "broken/map_single.txt": b"",
    "stray/_SUCCESS": b"",
}


def timestamp_at_hour(hours: float | None) -> datetime | None:
    return (
        None
        if hours is None
        else datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


# (change_id, code, change_type, title, kind, parent_code, changed_at hour, received_at hour)
CHANGES = [
    (1, "A", "delete", None, None, None, 30, 31),
    (2, "N", "upsert", "New marsh fever", "category", "A", 23.9, 47.9),
    (4, "B", "upsert", "Broken rib", "category", None, 5, 6),
    (5, "C", "upsert", "Broken wrist", "category", "02", 5, 6),
    (6, "", "upsert", " ", "category", None, 24, 48.1),
    (2, "N", "upsert", "New marsh fever", "category", "A", 23.9, 47.9),
    (7, "A.1", "upsert", "No time", "category", None, None, 50),
    (8, "A.9", "UPSERT", "Wrong type", "category", None, 40, 50),
    (9, None, None, None, None, None, 40, 50),
    (10, "A", "upsert", "Too late", "category", None, 1, 900),
    (3, "B", "upsert", "Same time, smaller id", "category", None, 5, 901),
    (11, "C", "upsert", None, None, None, 800, 902),
    (6, "", "upsert", " ", "category", None, 24, 48.1),
]

# (source_code, recorded_at hour, weight)
CODED_RECORDS = [
    *(
        (code, hour, 3.0)
        for code in "ABCN"
        for hour in (0, 1, 5, 30, 743.9, 744, 800, None)
    ),
    *(
        (code, -1, None)
        for code in ("", None, "a ", "A.1", "C.9", "D3", "D3", "K2", "01", "L1")
    ),
    *((code, 50, 0.0) for code in ("SELF", "D4", "D4", "A.9", "00100")),
    ("D4", 50, 1e12),
]


def _vectors() -> list[tuple]:
    rng = random.Random(7)

    def random_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(32)]

    base_vector = random_vector()
    return [
        *(("source", code, random_vector()) for code, *_ in SOURCES[3:20]),
        *(("target", code, random_vector()) for code, *_ in TARGETS[3:20]),
        ("source", "no title", base_vector),
        ("target", "twin b", base_vector),
        ("target", "twin a", [2 * x for x in base_vector]),
        ("source", "A", [0.0] * 32),
        ("source", "short", base_vector[:31]),
        ("source", "absent", None),
        ("target", "1A", [None, *base_vector[1:]]),
        ("target", "1B", [float("nan"), *base_vector[1:]]),
        ("target", "2C", [float("-inf"), *base_vector[1:]]),
        ("Target", "wrong side", base_vector),
    ]


def write_table(
    directory: Path, name: str, rows: list[tuple], **columns: pa.DataType
) -> None:
    struct_array = pa.array(rows, pa.struct(columns))
    pq.write_table(
        pa.table(pa.RecordBatch.from_struct_array(struct_array)),
        directory / f"{name}.parquet",
    )


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    """Prepend row numbers, then reverse the rows so that nothing can rely on storage order."""
    return [(row_no, *row) for row_no, row in enumerate(rows, start=1)][::-1]


def _string_fields(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), TEXT)


def write_edge_case_tables(directory: Path) -> Path:
    def write(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        write_table(directory, name, rows, **columns)

    concept_columns = _string_fields("code title kind parent_code")
    write("source_concepts", _add_row_numbers(SOURCES), row_no=LONG, **concept_columns)
    write("source_classes", list(enumerate(CLASSES)), class_no=LONG, class_xml=TEXT)
    write(
        "target_tabulation",
        _add_row_numbers([(*row[:5], "l", row[5]) for row in TARGETS]),
        row_no=LONG,
        **_string_fields(
            "code title class_kind parent_uri foundation_uri linearization_uri is_residual"
        ),
    )
    mapping_columns = _string_fields(
        "source_code target_code source_title target_title"
    )
    write("map_single", _add_row_numbers(MAP_SINGLE), row_no=LONG, **mapping_columns)
    write(
        "map_multiple", _add_row_numbers(MAP_MULTIPLE), row_no=LONG, **mapping_columns
    )
    write(
        "saved_predictions",
        [(run_id, *row) for run_id, rows in RUNS.items() for row in rows],
        **_string_fields("run_id source_code target_code"),
        rank=pa.int32(),
        score=pa.float64(),
        probability=pa.float64(),
        abstain=pa.bool_(),
    )
    write(
        "run_manifests",
        list(MANIFESTS.items()),
        **_string_fields("run_id manifest_json"),
    )
    write(
        "raw_files",
        [
            (path, content, timestamp_at_hour(-(n // 2)))
            for n, (path, content) in enumerate(FILES.items())
        ],
        file_path=TEXT,
        file_bytes=pa.binary(),
        modified_at=TIME,
    )
    write(
        "concept_changes",
        [
            (*row[:6], timestamp_at_hour(row[6]), timestamp_at_hour(row[7]))
            for row in CHANGES
        ],
        change_id=LONG,
        **_string_fields("code change_type title kind parent_code"),
        changed_at=TIME,
        received_at=TIME,
    )
    write(
        "concept_vectors",
        _add_row_numbers(_vectors()),
        vector_id=LONG,
        **_string_fields("side code"),
        embedding=pa.list_(pa.float32()),
    )
    write(
        "coded_records",
        _add_row_numbers(
            [
                (code, timestamp_at_hour(hour), weight)
                for code, hour, weight in CODED_RECORDS
            ]
        ),
        record_id=LONG,
        source_code=TEXT,
        recorded_at=TIME,
        weight=pa.float64(),
    )
    return directory
