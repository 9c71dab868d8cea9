"""Brute-force Python reference implementations for logic SQL cannot express. Small inputs only."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

REQUIRED_HEADERS = {
    "tabulation.txt": "Code|Title|ClassKind|Parent|Foundation URI|Linearization URI|IsResidual",
    "map_single.txt": "sourceCode|targetCode|sourceTitle|targetTitle",
    "map_multiple.txt": "sourceCode|targetCode|sourceTitle|targetTitle",
}


def normalize(title):
    return " ".join((title or "").lower().split())


def _find_children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag]


def _get_label(node, kind):
    for rubric in _find_children(node, "Rubric"):
        labels = (
            _find_children(rubric, "Label")
            if rubric.getAttribute("kind") == kind
            else []
        )
        nodes = labels[0].childNodes if labels else []
        leading_nodes = takewhile(
            lambda child: not isinstance(child, minidom.Element), nodes
        )
        if text := "".join(
            child.data for child in leading_nodes if isinstance(child, minidom.Text)
        ):
            return text.strip()
    return ""


def concept(node):
    parents = _find_children(node, "SuperClass")[:1]
    parent_codes = [
        parent.getAttribute("code") for parent in parents if parent.hasAttribute("code")
    ]
    title = _get_label(node, "preferred") or _get_label(node, "inclusion")
    return {
        "code": node.getAttribute("code"),
        "title": title,
        "kind": node.getAttribute("kind"),
        "parent_code": parent_codes[0] if parent_codes else None,
        "title_normalized": normalize(title),
    }


def parse_xml_root(text):
    try:
        return minidom.parseString(text or "").documentElement
    except ExpatError:
        return None


def source_classes(rows):
    roots = ((row["class_no"], parse_xml_root(row["class_xml"])) for row in rows)
    classes = (
        (class_no, root) for class_no, root in roots if root and root.tagName == "Class"
    )
    return [{"class_no": class_no, **concept(root)} for class_no, root in classes]


def parse_document_concepts(content):
    return [
        concept(node)
        for node in parse_xml_root(content.decode()).getElementsByTagName("Class")
    ]


def build_target_concept(
    code, title, kind, parent_uri, foundation_uri, linearization_uri, raw_residual
):
    title = re.sub(r"\A[- ]+", "", title or "").strip()
    is_residual = (
        raw_residual == "True"
        if (raw_residual or "False") in ("True", "False")
        else None
    )
    return {
        "code": code or "",
        "title": title,
        "kind": kind or "",
        "parent_uri": parent_uri or "",
        "foundation_uri": foundation_uri or "",
        "linearization_uri": linearization_uri or "",
        "is_residual": is_residual,
        "title_normalized": normalize(title),
    }


def build_tabulation_concepts(rows):
    return [
        {"row_no": row["row_no"], **build_target_concept(*list(row.values())[1:])}
        for row in rows
    ]


def split_records(content, separator):
    lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [record for record in csv.reader(lines, delimiter=separator) if record]


def extract_required_fields(file_name, content):
    header, *body = split_records(content, "\t")
    column_indexes = [
        header.index(column) for column in REQUIRED_HEADERS[file_name].split("|")
    ]
    return [
        [record[i] if i < len(record) else "" for i in column_indexes]
        for record in body
    ]


def get_file_status(file_name, content):
    if not content:
        return "missing" if content is None else "empty", ""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "bad_encoding", ""
    if file_name == "classes.xml":
        return "ok" if parse_xml_root(text) else "malformed", ""
    header = text.split("\n")[0].removesuffix("\r").split("\t")
    missing_columns = sorted(set(REQUIRED_HEADERS[file_name].split("|")) - set(header))
    return "missing_columns" if missing_columns else "ok", "|".join(missing_columns)


def group_by_delivery(raw_files):
    deliveries = defaultdict(dict)
    for row in raw_files:
        delivery, file_name = row["file_path"].split("/")
        deliveries[delivery][file_name] = row["file_bytes"]
    return deliveries


def is_usable(files, file_name):
    return get_file_status(file_name, files.get(file_name))[0] == "ok"


def parse_delivered_pairs(files):
    pairs = {}
    for file_name in ("map_single.txt", "map_multiple.txt"):
        for fields in (
            extract_required_fields(file_name, files[file_name])
            if is_usable(files, file_name)
            else []
        ):
            pairs.setdefault(tuple(fields[:2]), fields)
    return pairs


def filter_matchable(concepts):
    return [c for c in concepts if c["kind"] == "category" and normalize(c["title"])]


def _count_ngrams(concept_row):
    title = normalize(concept_row["title"])
    return Counter(
        title[i : i + n] for n in (2, 3, 4) for i in range(len(title) - n + 1)
    )


def compute_cosine_similarities(sources, targets, corpus=None, max_features=50_000):
    """Return the source-by-target TF-IDF cosine similarity matrix.

    Weights are fitted on ``corpus``, which defaults to the sources and targets combined.
    """
    documents = [_count_ngrams(row) for row in corpus or sources + targets]
    term_freq, doc_freq = Counter(), Counter()
    for ngram_counts in documents:
        term_freq.update(ngram_counts)
        doc_freq.update(set(ngram_counts))
    top_ngrams = sorted(term_freq, key=lambda ngram: (-term_freq[ngram], ngram))[
        :max_features
    ]
    vocabulary = {ngram: index for index, ngram in enumerate(top_ngrams)}

    def vectorize(rows):
        matrix = np.zeros((len(rows), len(vocabulary)))
        for index, row in enumerate(rows):
            for ngram, count in _count_ngrams(row).items():
                if ngram in vocabulary:
                    idf = math.log((1 + len(documents)) / (1 + doc_freq[ngram])) + 1
                    matrix[index, vocabulary[ngram]] = count * idf
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    return np.minimum(vectorize(sources) @ vectorize(targets).T, 1.0)


def predictions(sources, targets, corpus=None, top_k=10, max_features=50_000):
    sources, targets, rows = filter_matchable(sources), filter_matchable(targets), []
    for source, scores in zip(
        sources,
        compute_cosine_similarities(sources, targets, corpus, max_features).tolist(),
    ):
        candidates = zip(scores, (target["code"] for target in targets))
        top_candidates = sorted(
            candidates, key=lambda candidate: (-round(candidate[0], 9), candidate[1])
        )[:top_k]
        total_score = sum(score for score, _ in top_candidates) or 1.0
        rows += [
            {
                "source_code": source["code"],
                "target_code": code,
                "rank": index + 1,
                "score": score,
                "probability": score / total_score,
                "abstain": score < 0.01,
            }
            for index, (score, code) in enumerate(top_candidates)
        ]
    return rows


def verdicts(rows, true_pairs):
    """Map each source code to the correctness flags of its predictions, in rank order."""
    flags_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["rank"], -round(r["score"], 9), r["target_code"])
    ):
        flags_by_source[row["source_code"]].append(
            (row["source_code"], row["target_code"]) in true_pairs
        )
    return flags_by_source
