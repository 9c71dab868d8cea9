"""Hand-computed synthetic examples covering query statuses, tie-breaking and null handling."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from taxolink.plans.catalogue import all_plans
from tests.odd_tables import timestamp_at_hour, write_table
from tests.support import sort_rows, collect_tuples

R1, R2, R3, R4, R5 = (f"2026010{day}_000000" for day in range(1, 6))


def run(run_id, *rows):
    """Build predictions from (source, target, rank[, score=0.5, probability=1, abstain=False])."""
    return [(run_id, *row, *(0.5, 1.0, False)[len(row) - 3 :]) for row in rows]


def make_mapping_rows(*rows):
    return [(row_no, *row, "", "") for row_no, row in enumerate(rows)]


def sources(*rows):
    """Build source concept rows from (code, title[, kind="category", parent=None])."""
    return [
        (n, *row, *("category", None)[len(row) - 2 :])
        for n, row in enumerate(rows, start=1)
    ]


def targets(*rows):
    """Build target category rows from (code, title[, parent code]), using the code as the URI."""
    return [
        (row_no, code, title, "category", "".join(parent), code, "", "False")
        for row_no, (code, title, *parent) in enumerate(rows, start=1)
    ]


def vectors(*rows):
    return [
        (n, side, code, [*values] + [0.0] * 30)
        for n, (side, code, *values) in enumerate(rows)
    ]


def make_change_rows(*rows):
    """Build concept change rows from (change id, code, change type, title, kind, edit hour)."""
    return [
        (*row[:5], None, timestamp_at_hour(row[5]), timestamp_at_hour(9_000))
        for row in rows
    ]


def make_coded_records(*rows):
    return [
        (n, code, timestamp_at_hour(hour), weight)
        for n, (code, hour, weight) in enumerate(rows, start=1)
    ]


def recipe(**config):
    return {
        "method": "m",
        "method_version": "1",
        "config": config,
        "input_files": {"a": "1"},
    }


TREE = targets(
    ("R", "r"),
    ("P", "p", "R"),
    ("Q", "q", "R"),
    ("P1", "a", "P"),
    ("P2", "b", "P"),
    ("S", "other root"),
    ("O", "orphan", "gone"),
)
CROSSWALK = {
    "map_single": make_mapping_rows(
        ("split", "P1"), ("half", "Q"), ("half", "P1&P2"), ("blank", "")
    ),
    "map_multiple": make_mapping_rows(("split", "P1"), ("split", "P2")),
    "saved_predictions": run(
        R1, ("guess", "P", 1), ("split", "Q", 1), ("blank", "Q", 1)
    )
    + run(R2, ("blank", "Q", 1, 0.0, 0.0, True)),
    "target_tabulation": TREE,
    "coded_records": make_coded_records(
        ("split", 0, 3.0),
        ("guess", 743, None),
        ("half", 744, 8.0),
        (None, None, 2.0),
        ("blank", 0, 0.0),
    ),
}

# Maps each query name to (input rows by table, expected output rows).
EXAMPLES = {
    "validate_predictions": (
        {
            "saved_predictions": run(
                R1,
                *[("fine", "A", 1, 1 + 1e-10, 0.6), ("fine", "B", 2, 0.4, 0.4)],
                *[("zeros", "A", 1, 0.0, 0.0), ("zeros", "B", 2, 0.0, 0.0)],
            )
            + run(
                R2,
                *[("wild", "A", 1, 1.5), ("short", "A", 1, 0.5, 0.9), ("gap", "A", 2)],
                *[("rising", "A", 1, 0.2, 0.5), ("rising", "B", 2, 0.3, 0.5)],
                *[(None, "A", 1, 0.5, 0.5), ("", "A", 1, 0.5, 0.5)],
            )
        },
        [(R1, 4, 2, 0, 0, 0, 0, True), (R2, 7, 5, 1, 1, 2, 1, False)],
    ),
    "verify_repeat_runs": (
        {
            "saved_predictions": run(R1, ("A", "T", 1), (None, "T", 1))
            + run(R2, ("", "T", 1), ("A", "T", 1, 0.5 + 1e-12))
            + run(R3, ("A", "T", 1), ("A", "T", 1), ("B", "T", 1))
            + run(R4, ("A", "T", 1)),
            "run_manifests": [
                *((run_id, json.dumps(recipe(top_k=1))) for run_id in (R1, R3, R5)),
                (R2, json.dumps(recipe(top_k=1), sort_keys=True, indent=1)),
                (R4, json.dumps(recipe(top_k=2))),
            ],
        },
        [(R2, R1, 2, 0, 0, True), (R3, R1, 1, 2, 1, False)],
    ),
    "reconcile_runs": (
        {
            "saved_predictions": run(
                R1, ("A", "T", 1), ("A", "U", 2, 0.4), ("A", "V", 3, 0.1)
            )
            + [row for run_id in (R2, R3, R5) for row in run(run_id, ("A", "T", 1))],
            "run_manifests": [
                (R1, json.dumps(recipe(top_k=2, abstain_threshold=0.5))),
                (R3, '{"config": {"top_k": 1}'),
                (R4, json.dumps(recipe(top_k=2) | {"stats": {"total_predictions": 7}})),
                (R5, "{}"),
            ],
        },
        [
            (R1, "paired", 3, None, 1, 2),
            (R2, "no_manifest", 1, None, None, None),
            (R3, "bad_manifest", 1, None, None, None),
            (R4, "no_predictions", 0, 7, 0, None),
            (R5, "paired", 1, None, None, None),
        ],
    ),
    "error_breakdown": (
        {
            "saved_predictions": run(
                R1,
                *[("tie", "Q", 1), ("tie", "P", 1), ("shy", "P", 1, 0.0, 0.0, True)],
                *[
                    ("low", "Q", 1, 0.6),
                    ("low", "P", 1),
                    (None, "P", 1),
                    ("part", "P", 1),
                ],
                *[("gone", "P", 1), ("edge", "", 1), ("missed", "Q", 1)],
            ),
            "map_single": make_mapping_rows(
                *((code, "P") for code in ("tie", "shy", "low", "missed"))
            ),
            "map_multiple": make_mapping_rows(
                ("part", "Q/P"), ("gone", "X"), ("edge", "X&")
            ),
            "target_tabulation": TREE,
        },
        [
            (R1, "top_hit", 2, 0.25),
            (R1, "ranked_low", 1, 0.125),
            (R1, "unmapped", 1, 0.125),
            (R1, "compound_member", 1, 0.125),
            (R1, "unreachable", 2, 0.25),
            (R1, "not_proposed", 1, 0.125),
        ],
    ),
    "run_regressions": (
        {
            "saved_predictions": run(R1, ("ancient", "T", 1))
            + run(R2, ("a", "F", 1), ("a", "T", 2), *zip("bcde", "FTFT", [1] * 4))
            + run(R3, *zip("abcdf", "TTFFT", [7] * 5)),
            "map_single": make_mapping_rows(*zip("abcdef", "TTTTTT")),
        },
        [
            ("a", 2, 1, "better"),
            ("b", None, 1, "better"),
            ("c", 1, None, "worse"),
            ("d", None, None, "same"),
            ("e", 1, None, "dropped"),
            ("f", None, 1, "new"),
        ],
    ),
    "first_correct_match": (
        {
            "saved_predictions": run(
                R1,
                ("A", "F", 3),
                ("A", "F", 3),
                ("A", "U", 9),
                ("A", "T", 9),
                (None, "F", 1),
            ),
            "map_single": make_mapping_rows(("A", "T"), ("A", "U")),
        },
        [(R1, "A", "T", 9, 0.5, 3), (R1, "", None, None, None, None)],
    ),
    "near_miss_distances": (
        {
            "saved_predictions": run(
                R1, *((code, "P1", 1) for code in "abcdef"), ("g", "P", 1)
            ),
            "map_single": make_mapping_rows(
                *zip("abcdde", ["P", "P2", "Q", "S", "O", "P1"])
            ),
            "map_multiple": make_mapping_rows(("g", "R"), ("g", "P2"), ("g", "Q")),
            "target_tabulation": TREE,
        },
        [
            ("a", "P1", "P", 1),
            ("b", "P1", "P2", 2),
            ("c", "P1", "Q", 3),
            ("d", "P1", None, None),
            ("g", "P", "P2", 1),
        ],
    ),
    "propagate_scores": (
        {
            "source_concepts": sources(("top", "t"), ("kid", "k", "category", "top")),
            "target_tabulation": TREE,
            "saved_predictions": run(
                R1,
                *[("top", "P", 1, 1.0), ("top", "P", 2, 0.2), ("top", None, 3)],
                *[("kid", "S", 1, 0.6), ("kid", "Q", 2, 0.6), ("kid", "P1", 3, 0.5)],
            ),
        },
        [
            ("top", "P", 1.0, 0.7, 1),
            ("kid", "P1", 0.5, 0.35 + 0.21, 1),
            ("kid", "Q", 0.6, 0.42, 2),
            ("kid", "S", 0.6, 0.42, 3),
        ],
    ),
    "hybrid_match": (
        {
            "source_concepts": sources(("S", "ab")),
            "target_tabulation": targets(
                ("both", "AB"), ("text", "ab"), ("away", "xy"), ("", "ab")
            ),
            "concept_vectors": vectors(
                *[("source", "S", 2.0, 0.0), ("target", "both", 3.0, 4.0)],
                *[("target", "sense", 1.0, 0.0), ("target", "away", -1.0, 0.0)],
            ),
        },
        [
            ("S", "both", 1, 1.0, 0.6, 0.8),
            ("S", "sense", 2, 0.0, 1.0, 0.5),
            ("S", "text", 3, 1.0, 0.0, 0.5),
            ("S", "away", 4, 0.0, -1.0, -0.5),
        ],
    ),
    "compare_matchers": (
        {
            "source_concepts": sources(("A", "ab"), ("B", "cd")),
            "target_tabulation": targets(("T", "ab"), ("U", "xy")),
            "concept_vectors": vectors(
                ("source", "B", 1.0, 0.0), ("target", "U", 1.0, 0.0)
            ),
            "map_single": make_mapping_rows(("A", "T"), ("B", "U")),
        },
        [
            ("match_concepts", 2, 1.0, 0.5, 1.0, 1.0, 0, 0, False),
            ("chapter_constrained_match", 2, 1.0, 0.5, 1.0, 1.0, 0, 0, False),
            ("parent_context_match", 2, 1.0, 0.5, 1.0, 1.0, 0, 0, False),
            ("embedding_match", 2, 0.5, 0.5, 0.5, 0.5, 1, 1, True),
            ("hybrid_match", 2, 1.0, 1.0, 1.0, 1.0, 1, 0, False),
        ],
    ),
    "char_ngram_counts": (
        {"source_concepts": sources(("A", " AAa "), ("B", "q"), ("C", "xyz", "block"))},
        [("source", 1, "aa", 2), ("source", 1, "aaa", 1)],
    ),
    "cosine_scores": (
        {
            "source_concepts": sources(("A", "ab"), ("A", "zz")),
            "target_tabulation": targets(("T", "abc")),
            "saved_predictions": run(R1, ("A", "T", 1), ("A", "T", 2), ("A", None, 3))
            + run(R2, ("A", "T", 1), ("A", "gone", 2)),
        },
        [
            (
                "A",
                "T",
                2,
                1 / math.sqrt(1 + 2 * ((1 + math.log(2)) / (1 + math.log(4 / 3))) ** 2),
            ),
            ("A", "gone", 1, None),
        ],
    ),
    "mapping_conflicts": (
        {
            "map_single": make_mapping_rows(
                *zip("aabcde", "TUTTT"), ("e", "T"), ("e", None)
            ),
            "map_multiple": make_mapping_rows(*zip("abcc", "TUTU")),
        },
        [("a", 2, 1, 1, "several_best"), ("b", 1, 1, 0, "best_not_listed")],
    ),
    "withdrawn_codes": (
        {
            "source_concepts": sources(("A", None, "block")),
            "target_tabulation": targets(("T", "t")),
            "saved_predictions": run(R1, ("A", "A", 1), ("A", "A", 2), (None, "T", 1))
            + run(R2, ("a", "A", 1)),
        },
        [("source", "a", 1, 1, R2), ("target", "A", 3, 2, R2)],
    ),
    "vocabulary_drift": (
        {
            "source_concepts": sources(("A", "ab")),
            "concept_changes": make_change_rows(
                (1, "A", "upsert", "zz", "category", 5),
                (2, "A", "upsert", "abc", "category", 5),
                (3, "B", "upsert", "ab", "category", 1),
                (4, "B", "delete", None, None, 2),
            ),
        },
        [(2, "A", 3, 2, 2 / 3)],
    ),
    "translate_coded_records": (
        CROSSWALK,
        [
            (1, timestamp_at_hour(0), "split", "P1", "official", 2, 1.5),
            (1, timestamp_at_hour(0), "split", "P2", "official", 2, 1.5),
            (2, timestamp_at_hour(743), "guess", "P", "predicted", 1, 1.0),
            (3, timestamp_at_hour(744), "half", "P1&P2", "official", 2, 4.0),
            (3, timestamp_at_hour(744), "half", "Q", "official", 2, 4.0),
            (4, None, "", "", "untranslated", 0, 2.0),
            (5, timestamp_at_hour(0), "blank", "", "untranslated", 0, 0.0),
        ],
    ),
    "tabulate_recoded_cases": (
        CROSSWALK,
        [
            ("", False, 0, "", 1, 2.0, 0.0),
            ("2026-01", False, 0, "", 1, 0.0, 0.0),
            ("2026-01", True, 1, "R", 2, 4.0, 1.0),
            ("2026-01", True, 2, "P", 2, 4.0, 1.0),
            ("2026-01", True, 4, "P1", 1, 1.5, 0.0),
            ("2026-01", True, 5, "P2", 1, 1.5, 0.0),
            ("2026-02", False, 0, "", 1, 4.0, 0.0),
            ("2026-02", True, 1, "R", 1, 4.0, 0.0),
            ("2026-02", True, 3, "Q", 1, 4.0, 0.0),
        ],
    ),
    "audit_coded_records": (
        {
            "source_concepts": sources(
                ("A", "older"), ("A", "released"), ("K", None, None)
            ),
            "concept_changes": make_change_rows(
                *[(7, "A", "upsert", "edited", "category", 10)] * 2,
                (6, "A", "delete", None, None, 10),
                (5, "A", "delete", "kept by mistake", None, 20),
                (8, "A", "UPSERT", "invalid", "category", 25),
                (9, "N", "upsert", "new", "block", 10),
            ),
            "coded_records": make_coded_records(
                *(("A", hour, 1.0) for hour in (9, 10, 30, None)),
                *[(None, None, 1.0), ("N", 9, 1.0), ("N", 11, 1.0), ("K", 0, 1.0)],
            ),
        },
        [
            (1, "A", "valid", None, "released"),
            (2, "A", "valid", 7, "edited"),
            (3, "A", "deleted", 5, None),
            (4, "A", "no_time", None, None),
            (5, "", "blank_code", None, None),
            (6, "N", "unknown", None, None),
            (7, "N", "not_category", 9, "new"),
            (8, "K", "not_category", None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures; unlisted tables are empty."""

    def run_example(name, data_dir):
        for path in odd_dir.glob("*.parquet"):
            columns = {field.name: field.type for field in pq.read_schema(path)}
            write_table(
                data_dir, path.stem, EXAMPLES[name][0].get(path.stem, []), **columns
            )
        return collect_tuples(all_plans()[name](spark, str(data_dir)))

    items = (item for item in request.session.items if item.path == request.path)
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(EXAMPLES[name][1])
    ]
    assert results[name].result() == expected
