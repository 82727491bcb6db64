"""Detect license statements in documents using an ordered table of signature rules.

Text is tokenized into words, so line wrapping, comment markers and punctuation do not affect matching. A single pass
finds the keywords present, and only rules with those keywords evaluate their regular expressions. Overlaps are then
resolved: a detection contained in another is dropped, and for partially overlapping or identical spans the earlier rule
takes priority. All steps are row-level expressions built from native Spark functions, so there is no shuffle.
"""

import json
from collections.abc import Callable, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    isnotnull,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from duebook.llm.columns import evaluate_once, extract_matches, text_or_empty

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = "array<struct<rule: int, label: string, keyword: string, confidence: double, pattern: string, base: boolean>>"


class LicenseRule(NamedTuple):
    """A license signature. ``pattern`` matches whole lowercase words separated by single spaces, including ``keyword``.

    Matches of a ``base`` rule are reported even when a longer signature covers them.
    """

    label: str
    keyword: str
    confidence: float
    pattern: str
    base: bool = False


BASE_RULES = (
    LicenseRule("mit", "mit", 0.8, "mit license", base=True),
    LicenseRule("apache", "apache", 0.8, "apache license", base=True),
    LicenseRule("gpl", "general", 0.8, "general public license", base=True),
)


def load_standard_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order, followed by ``BASE_RULES``."""
    lines = (
        files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    records = [
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    ]
    return [
        *(
            LicenseRule(label, keyword, float(confidence), pattern)
            for label, keyword, confidence, pattern in records
        ),
        *BASE_RULES,
    ]


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, resolved ``detections``, all ``base_mentions``, ``labels`` and ``score`` per row.

    Each detection has a zero-based ``first_word``, an exclusive ``end_word``, and the index, ``label`` and
    ``confidence`` of its ``rule``. ``labels`` holds the sorted distinct labels from both arrays, and ``score`` is their
    maximum confidence, or 0 if both are empty.

    A null or empty text has no words and no detections. Rows are scanned independently, in time linear in their
    length, and are not deduplicated; other columns are ignored.
    """
    rules = load_standard_rules() if rules is None else rules
    words = col("words")
    raw_detections = col("found")
    lowercase_text = translate(
        text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    scanned_df = documents.select(
        "doc_id", extract_matches(lowercase_text, WORD_PATTERN).alias("words")
    ).select(
        "doc_id",
        size(words).cast("long").alias("n_words"),
        _find_detections(words, rules).alias("found"),
    )
    resolved_df = scanned_df.select(
        "doc_id",
        "n_words",
        _suppress_overlaps(
            _suppress_overlaps(raw_detections, _strictly_contains),
            _overlaps_with_priority,
        ).alias("detections"),
        F.filter(raw_detections, lambda detection: detection["base"]).alias(
            "base_mentions"
        ),
    )
    reported_detections = concat("detections", "base_mentions")
    return resolved_df.withColumns(
        {
            "labels": sort_array(array_distinct(reported_detections["label"])),
            "score": coalesce(array_max(reported_detections["confidence"]), lit(0.0)),
        }
    )


def _find_detections(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules whose keyword appears in ``words``, sorted by ``first_word``."""
    whole_word_rules = [
        {
            **rule._asdict(),
            "rule": index,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for index, rule in enumerate(rules)
    ]
    rule_table = from_json(lit(json.dumps(whole_word_rules)), _RULES_SCHEMA)
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def apply_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_table, lambda rule: array_contains(matched_keywords, rule["keyword"])
        )

        def find_matches(text: Column) -> Column:
            matching_rules = F.filter(
                candidate_rules, lambda rule: regexp_like(text, rule["pattern"])
            )
            return sort_array(
                flatten(
                    transform(
                        matching_rules, lambda rule: _find_rule_matches(text, rule)
                    )
                )
            )

        return when(
            size(matched_keywords) > 0,
            evaluate_once(concat_ws(" ", words), find_matches),
        ).otherwise(array())

    return evaluate_once(array_intersect(words, keywords), apply_rules)


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Find the word offsets of a rule's matches by wrapping them in delimiters that cannot occur in a word."""

    def build_detection(first: Column, last: Column) -> Column:
        rule_fields = [
            rule[field].alias(field)
            for field in ("rule", "label", "confidence", "base")
        ]
        return struct(
            first.cast("long").alias("first_word"),
            (last + 1).cast("long").alias("end_word"),
            *rule_fields,
        )

    def extract_spans(marked_words: Column) -> Column:
        first_indices = transform(
            marked_words, lambda word, index: when(word.startswith("<"), index)
        )
        last_indices = transform(
            marked_words, lambda word, index: when(word.endswith(">"), index)
        )
        return zip_with(
            F.filter(first_indices, isnotnull),
            F.filter(last_indices, isnotnull),
            build_detection,
        )

    return evaluate_once(
        split(regexp_replace(text, rule["pattern"], lit("<$0>")), " "), extract_spans
    )


def _detection_length(detection: Column) -> Column:
    return detection["end_word"] - detection["first_word"]


def _strictly_contains(other: Column, own: Column) -> Column:
    covers = (other["first_word"] <= own["first_word"]) & (
        other["end_word"] >= own["end_word"]
    )
    return covers & (_detection_length(other) > _detection_length(own))


def _overlaps_with_priority(other: Column, own: Column) -> Column:
    overlaps = (other["first_word"] < own["end_word"]) & (
        own["first_word"] < other["end_word"]
    )
    return overlaps & (other["rule"] < own["rule"])


def _suppress_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each of the sorted ``detections`` that an overlapping detection ``suppresses``.

    Each rule starts at most one match per word, so overlapping detections lie within a bounded ``radius`` of each other
    in the array. This keeps the cost linear even for a text consisting entirely of license names.
    """

    def filter_detections(sorted_detections: Column) -> Column:
        def filter_within_radius(radius: Column) -> Column:
            def should_keep(own: Column, index: Column) -> Column:
                neighbors = F.slice(
                    sorted_detections,
                    greatest(index - radius, lit(0)) + 1,
                    2 * radius + 1,
                )
                return ~exists(neighbors, lambda other: suppresses(other, own))

            return F.filter(sorted_detections, should_keep)

        max_length = array_max(transform(sorted_detections, _detection_length))
        return evaluate_once(
            (size(array_distinct(sorted_detections["rule"])) * max_length).cast("int"),
            filter_within_radius,
        )

    return evaluate_once(detections, filter_detections)
