"""Check code repair, crosswalk audits and pattern mining against manual or brute-force results."""

import itertools
import random

from taxolink.operators import hierarchy, patterns, records
from tests.support import collect_tuples


def test_code_repair_uses_longest_known_normalized_prefix_and_is_idempotent(spark):
    known_codes = ["A01", "A01.1", "A01.1", "B2.0", "B20", "007", " . ", "", None]
    sources_df = spark.createDataFrame([(code,) for code in known_codes], "code string")
    expected = [
        ("A01.1", "known", "A01.1"),
        (" . ", "known", " . "),
        (" a\N{NO-BREAK SPACE}011\x1f", "respelled", "A01.1"),
        ("A01.19-local", "shortened", "A01.1"),
        ("a01.2", "shortened", "A01"),
        ("b20", "ambiguous", "b20"),
        ("B20.9", "ambiguous", "B20.9"),
        ("A0", "unknown", "A0"),
        ("7", "unknown", "7"),
        ("..", "blank", ".."),
        ("", "blank", ""),
    ]
    rows = [(n, code or None, None) for n, (code, *_) in enumerate(expected * 2)]
    records_df = spark.createDataFrame(
        rows, "record_id long, source_code string, weight double"
    )
    repairs_df = records.build_code_repairs(records_df, sources_df)
    assert collect_tuples(repairs_df) == sorted((*row, 2) for row in expected)

    repaired_df = records.apply_repairs(records_df, repairs_df)
    actual = collect_tuples(
        repaired_df, "record_id", "entered_code", "status", "source_code", "weight"
    )
    assert actual == [(n, *row, None) for n, row in enumerate(expected * 2)]
    assert (
        records.build_code_repairs(repaired_df, sources_df)
        .where("source_code != repaired_code")
        .isEmpty()
    )
    statuses_df = (
        records.build_code_repairs(records_df, sources_df.limit(0))
        .select("status")
        .distinct()
    )
    assert collect_tuples(statuses_df) == [("blank",), ("unknown",)]


def test_crosswalk_audit_classifies_every_target_position_relative_to_anchors(spark):
    paths = dict(root=[1], mid=[2, 1], low=[3, 2, 1], side=[4, 1], far=[5], loose=[6])
    rows = [
        (p[0], code, "orphan" if code == "loose" else "rooted", p)
        for code, p in paths.items()
    ]
    targets_df = spark.createDataFrame(rows, ["row_no", "code", "status", "path"])
    source_path = ["child", "parent", "top"]
    sources_df = spark.createDataFrame(
        [(code, source_path[n:]) for n, code in enumerate(source_path)],
        "code string, path array<string>",
    )
    expected = [
        ("child", "far", "top", "other_tree"),
        ("child", "low", "top", "consistent"),
        ("child", "mid", "top", "consistent"),
        ("child", "mid&low", "top", "unplaced"),
        ("child", "root", "top", "inverted"),
        ("child", "side", "top", "other_branch"),
        ("parent", "loose", "top", "unplaced"),
        ("stranger", "mid", None, "no_anchor"),
        ("top", "mid", None, "no_anchor"),
    ]
    schema = "source_code string, target_code string, origin string"
    crosswalk_df = spark.createDataFrame(
        [(*row[:2], "official") for row in expected], schema
    )
    assert (
        collect_tuples(
            hierarchy.audit_crosswalk(crosswalk_df, sources_df, targets_df).drop(
                "origin"
            )
        )
        == expected
    )


def test_closed_patterns_match_brute_force_including_long_shared_title(spark):
    rng = random.Random(4)
    long_title = [f"w{n:03d}" for n in range(200)]
    cases = [
        (["all", *rng.sample("abcdefg", rng.randrange(6))], n % 3 > 0)
        for n in range(150)
    ]
    cases += [(["all", "a", *long_title], False)] * 8 + [
        (["all", "b", *long_title], True)
    ] * 7
    expected = set()
    for size in range(9):
        for itemset in itertools.combinations([*"abcdefg", long_title[0]], size):
            covered = [
                (set(words), hit) for words, hit in cases if set(itemset) <= set(words)
            ]
            if 21 * len(covered) >= len(cases):
                closure = set.intersection(*(words for words, _ in covered))
                expected.add(
                    (
                        " ".join(sorted(closure)),
                        len(covered),
                        sum(hit for _, hit in covered),
                    )
                )
    cases_df = spark.createDataFrame(cases, "words array<string>, is_matched boolean")
    patterns_df = patterns.mine_closed_patterns(cases_df, min_cases=5, one_in=21)
    assert collect_tuples(
        patterns_df.selectExpr("concat_ws(' ', pattern) AS p", "total", "matched")
    ) == sorted(expected)
    assert patterns.mine_closed_patterns(cases_df.limit(4), 5, 1_000).isEmpty()
    assert patterns.mine_closed_patterns(cases_df.limit(0), 5, 1_000).isEmpty()
