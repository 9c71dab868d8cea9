"""Check plans that parse files or use parsed files against brute-force implementations."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from taxolink.plans import ingest_sql, jobs_sql
from taxolink.schemas import MAPPING_COLUMNS, METRIC_COLUMNS, PREDICTION_COLUMNS
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    read_official_pairs,
    run_sql,
    read_stored_rows,
)


@pytest.fixture
def deliveries(tables_dir):
    return slow.group_by_delivery(read_stored_rows(tables_dir, "raw_files"))


@pytest.fixture
def classes(tables_dir):
    return slow.source_classes(read_stored_rows(tables_dir, "source_classes"))


@pytest.fixture
def targets(tables_dir):
    return slow.build_tabulation_concepts(
        read_stored_rows(tables_dir, "target_tabulation")
    )


@pytest.fixture
def merged(tables_dir, classes):
    def get_latest_states(rows, order_col):
        fields = ("title", "kind", "parent_code")
        rows = sorted(rows, key=lambda row: row[order_col])
        return {
            row["code"]: {f: row[f] or "" for f in fields}
            for row in rows
            if row["code"]
        }

    def normalize_state(state):
        return {**state, "title": slow.normalize(state["title"])}

    old = get_latest_states(read_stored_rows(tables_dir, "source_concepts"), "row_no")
    new = get_latest_states(classes, "class_no")
    statuses = dict.fromkeys(old, "retired") | dict.fromkeys(new, "added")
    for code in old.keys() & new.keys():
        statuses[code] = (
            "unchanged"
            if normalize_state(old[code]) == normalize_state(new[code])
            else "changed"
        )
    latest = old | new
    return [
        {"code": code, **state, "status": statuses[code]}
        for code, state in latest.items()
    ]


def _parse_delivered_targets(files):
    rows = slow.extract_required_fields("tabulation.txt", files["tabulation.txt"])
    return [slow.build_target_concept(*fields) for fields in rows]


def test_load_source_classes(plan_rows, classes):
    assert_same_rows(plan_rows, classes)


def test_normalize_titles_strict(plan_rows, tables_dir, targets):
    expected = []
    for side, rows in (
        ("source", read_stored_rows(tables_dir, "source_concepts")),
        ("target", targets),
    ):
        for row in rows:
            title = slow.normalize(row["title"])
            unpunctuated = "".join(
                c for c in title if not unicodedata.category(c).startswith("P")
            )
            expected.append(
                {
                    "side": side,
                    "row_no": row["row_no"],
                    "title_normalized": title,
                    "title_nfkd": unicodedata.normalize("NFKD", title),
                    "title_bare": unicodedata.normalize("NFKD", unpunctuated),
                }
            )
    assert_same_rows(plan_rows, expected)


def test_validate_input_files(plan_rows, deliveries):
    file_names = ["classes.xml", *slow.REQUIRED_HEADERS]
    expected = []
    for delivery, files in deliveries.items():
        usable = [slow.is_usable(files, name) for name in file_names]
        for name in file_names:
            status, missing_columns = slow.get_file_status(name, files.get(name))
            expected.append(
                {
                    "delivery": delivery,
                    "file_name": name,
                    "status": status,
                    "missing_columns": missing_columns,
                    "can_infer": all(usable[:2]),
                    "can_evaluate": any(usable[2:]),
                }
            )
    assert_same_rows(plan_rows, expected)


def test_read_class_files(plan_rows, deliveries):
    expected = [
        {"delivery": delivery, **concept}
        for delivery, files in deliveries.items()
        if slow.is_usable(files, "classes.xml")
        for concept in slow.parse_document_concepts(files["classes.xml"])
    ]
    assert_same_rows(plan_rows, expected)


def test_read_tabulation_files(plan_rows, deliveries):
    expected = [
        {"delivery": delivery, **concept}
        for delivery, files in deliveries.items()
        if slow.is_usable(files, "tabulation.txt")
        for concept in _parse_delivered_targets(files)
    ]
    assert_same_rows(plan_rows, expected)


def test_read_mapping_files(plan_rows, deliveries):
    expected = [
        {"delivery": delivery, **dict(zip(MAPPING_COLUMNS, fields))}
        for delivery, files in deliveries.items()
        for fields in slow.parse_delivered_pairs(files).values()
    ]
    assert_same_rows(plan_rows, expected)


def _parse_prediction(fields):
    try:
        source, target, rank, score, probability, abstain = fields
        abstain_flag = ["false", "true"].index(abstain.lower())
        values = (
            source,
            target,
            int(rank),
            float(score),
            float(probability),
            bool(abstain_flag),
        )
    except ValueError:
        return None
    in_range = -(2**31) <= values[2] < 2**31 and all(map(math.isfinite, values[3:5]))
    return dict(zip(PREDICTION_COLUMNS, values)) if in_range else None


def test_report_concept_warnings(plan_rows, deliveries):
    failure_counts = Counter()
    excluded_counts = Counter()
    readers = {
        ("source", "classes.xml"): lambda files: slow.parse_document_concepts(
            files["classes.xml"]
        ),
        ("target", "tabulation.txt"): _parse_delivered_targets,
    }
    for delivery, files in deliveries.items():
        for (side, name), reader in readers.items():
            concepts = reader(files) if slow.is_usable(files, name) else []
            code_counts = Counter(concept["code"] for concept in concepts)
            for code, title, kind, *_ in (concept.values() for concept in concepts):
                checks = {
                    "missing_code": not code
                    and (side == "source" or kind == "category"),
                    "missing_title": not title,
                    "duplicate_code": code_counts[code] > 1
                    and (code or side == "source"),
                }
                keys = [
                    (delivery, side, check, code, kind)
                    for check in filter(checks.get, checks)
                ]
                failure_counts.update(keys)
                excluded_counts.update(keys if kind == "category" and not title else [])
    expected = [
        (*key, count, excluded_counts[key]) for key, count in failure_counts.items()
    ]
    assert sorted(tuple(row.values()) for row in plan_rows) == sorted(expected) != []


def _parse_delivered_predictions(deliveries):
    expected = []
    for delivery, files in deliveries.items():
        name_matches = (
            re.fullmatch(r"predictions_(\d{8}_\d{6})\.csv", name) for name in files
        )
        runs = {match[1]: files[match[0]] for match in name_matches if match}
        for run_id, content in runs.items():
            if content.decode(errors="replace").encode() == content:
                rows = filter(
                    None, map(_parse_prediction, slow.split_records(content, ",")[1:])
                )
                run_key = {"delivery": delivery, "run_id": run_id}
                expected += [
                    {**run_key, **row, "is_latest": run_id == max(runs)} for row in rows
                ]
    return expected


def test_read_prediction_files(plan_rows, deliveries):
    assert_same_rows(plan_rows, _parse_delivered_predictions(deliveries))


def test_evaluate_outside_runs(plan_rows, tables_dir, deliveries):
    runs = {}
    for row in _parse_delivered_predictions(deliveries) + read_stored_rows(
        tables_dir, "saved_predictions"
    ):
        runs.setdefault((row.get("delivery", ""), row["run_id"]), []).append(row)
    assert sorted((row["delivery"], row["run_id"]) for row in plan_rows) == sorted(runs)
    history, manifests = (
        {("", row["run_id"]): row for row in run_sql(tables_dir, query)}
        for query in (jobs_sql.EVALUATE_RUN_HISTORY, ingest_sql.READ_RUN_MANIFESTS)
    )
    manifests["good", "20260101_000000"] = {"method": "own", "top_k": 2}
    manifest_defaults = dict(method="unknown", method_version="unknown", input_files="")
    manifest_defaults |= dict(source_version="N/A", target_version="N/A")
    for row in plan_rows:
        key, files = (row["delivery"], row["run_id"]), deliveries[row["delivery"]]
        expected = manifest_defaults | manifests.get(key, {}) | history.get(key, {})
        if any(
            slow.is_usable(files, name)
            for name in ("map_single.txt", "map_multiple.txt")
        ):
            expected |= _metrics(runs[key], slow.parse_delivered_pairs(files))
        expected |= dict(delivery=key[0], run_id=key[1], n_rows=len(runs[key]))
        assert list(row)[12:] == METRIC_COLUMNS
        assert row == pytest.approx({name: expected.get(name) for name in row})


def test_inference_job(plan_rows, classes, targets):
    assert_same_rows(plan_rows, slow.predictions(classes, targets))


def test_match_and_evaluate(plan_rows, tables_dir, classes, targets):
    predictions = slow.predictions(classes, targets)
    true_pairs = read_official_pairs(tables_dir)
    assert_same_rows(plan_rows, [_metrics(predictions, true_pairs)])


def _metrics(predictions, true_pairs):
    hit_flags = slow.verdicts(predictions, true_pairs)
    n = len(hit_flags)
    n_true = {
        code: sum(source == code for source, _ in true_pairs) for code in hit_flags
    }
    n_abstained = len({row["source_code"] for row in predictions if row["abstain"]})

    def count_hits(k):
        return sum(any(flags[:k]) for flags in hit_flags.values())

    return {
        "total_source": n,
        "matched_source": count_hits(None),
        "coverage": count_hits(None) / n,
        "exact_match_top1": count_hits(1) / n,
        "exact_match_top5": count_hits(5) / n,
        "exact_match_top10": count_hits(10) / n,
        "precision_at1": count_hits(1) / n,
        "recall_at1": sum(
            1 / n_true[code] for code, flags in hit_flags.items() if flags[0]
        )
        / n,
        "abstained_count": n_abstained,
        "abstained_pct": n_abstained / n,
        "missing_in_gt": list(n_true.values()).count(0),
    }


def test_match_deliveries(plan_rows, deliveries):
    expected = []
    for delivery, files in deliveries.items():
        if not (
            slow.is_usable(files, "classes.xml")
            and slow.is_usable(files, "tabulation.txt")
        ):
            continue
        sources = slow.parse_document_concepts(files["classes.xml"])
        targets = _parse_delivered_targets(files)
        predictions = slow.predictions(sources, targets)
        hit_flags = slow.verdicts(
            predictions, slow.parse_delivered_pairs(files)
        ).values()
        has_mapping = any(
            slow.is_usable(files, name)
            for name in ("map_single.txt", "map_multiple.txt")
        )
        n = max(len(hit_flags), 1)
        expected.append(
            {
                "delivery": delivery,
                "source_count": len(slow.filter_matchable(sources)),
                "target_count": len(slow.filter_matchable(targets)),
                "total_predictions": len(predictions),
                "abstained_rows": sum(row["abstain"] for row in predictions),
                "coverage": sum(map(any, hit_flags)) / n if has_mapping else None,
                "exact_match_top1": (
                    sum(flags[0] for flags in hit_flags) / n if has_mapping else None
                ),
            }
        )
    assert_same_rows(plan_rows, expected)


def test_merge_source_release(plan_rows, merged):
    assert_same_rows(plan_rows, merged)


def test_rematch_changed_concepts(plan_rows, tables_dir, merged, targets):
    added_or_changed = [row for row in merged if row["status"] in ("added", "changed")]
    corpus = slow.filter_matchable(
        read_stored_rows(tables_dir, "source_concepts") + targets
    )
    assert_same_rows(plan_rows, slow.predictions(added_or_changed, targets, corpus))
