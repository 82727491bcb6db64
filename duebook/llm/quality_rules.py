"""Heuristic quality rules, with results stored as a failure bitmask per document.

Scanning the text is the expensive step, so it happens once: the rule results hold each document's metrics and one bit
per failed rule. A separate, versioned policy determines which failures reject a document. Applying a policy, comparing
two policies and running rule ablations only need bitwise operations on those results. Everything uses built-in Spark
functions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from duebook.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    count_matches,
    extract_matches,
    text_or_empty,
)

_WINDOW_WORDS = 5


def _exceeds_percent(
    numerator_col: str, percent: int, denominator_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(numerator_col) > percent * col(denominator_col)


# Failure condition for each rule. A rule's position is its bit index in stored results, so append new rules at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: col("n_words") < 10,
    "repeated_windows": _exceeds_percent("n_repeat_words", 20, "n_words"),
    "symbol_heavy": _exceeds_percent("n_symbols", 25, "n_words"),
    "repeated_lines": _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "short_words": _exceeds_percent("n_words", 50, "word_chars"),
    "long_words": _exceeds_percent("word_chars", 1_500, "n_words"),
    "shouting": _exceeds_percent("n_capitals", 35, "word_chars"),
    "exclaiming": _exceeds_percent("n_exclamations", 40, "n_words"),
    "few_letters": _exceeds_percent("n_non_letters", 50, "word_chars"),
    "small_vocabulary": lambda: col("n_distinct_words") < 2 * sqrt("n_words"),
    "bullet_list": _exceeds_percent("n_bullet_lines", 90, "n_lines"),
    "cut_off_lines": _exceeds_percent("n_ellipsis_lines", 30, "n_lines"),
    "no_sentences": lambda: col("n_sentence_ends") == 0,
    "short_lines": _exceeds_percent("n_lines", 33, "n_words"),
    "broken_encoding": _exceeds_percent("n_garbled", 1, "word_chars"),
    "placeholder_text": lambda: col("n_placeholders") > 0,
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` ones."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = bit_count(failures.bitwiseAND(rules_to_bitmask(self.minor)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy("base-1", fatal=("too_short", "repeated_windows"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "shouting",
        "exclaiming",
        "few_letters",
        "broken_encoding",
        "placeholder_text",
    ),
    minor=(
        "repeated_lines",
        "short_words",
        "long_words",
        "small_vocabulary",
        "bullet_list",
        "cut_off_lines",
        "no_sentences",
        "short_lines",
    ),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy(
    "strict-1", fatal=(*STANDARD_POLICY.fatal, *STANDARD_POLICY.minor)
)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, full-text metrics and ``failures`` bitmask, with one bit per entry in ``RULES``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a five-word window that occurs more than once in the text.
    A null text is treated as empty: all its metrics are 0 and it fails ``too_short``. Rows are evaluated independently,
    without deduplication. Other columns are ignored.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed = documents.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": extract_matches(text, WORD_PATTERN),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_non_letters": count_matches(text, r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_sentence_ends": count_matches(text, r"[.!?。]"),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•◦▪]"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_garbled": count_matches(text, r"[�\x00-\x08]"),
        "n_placeholders": count_matches(text, r"orem [Ii]psum"),
    }
    with_metrics = parsed.select(
        "doc_id", *[value.cast("long").alias(name) for name, value in metrics.items()]
    )
    failure_bits = [
        shiftleft(predicate().cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    ]
    return with_metrics.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``failed_rules`` names and the ``policy`` version to the output of ``evaluate_rules``."""
    failures = col("failures")
    failed_rule_names = [
        when(failures.bitwiseAND(rules_to_bitmask([rule])) != 0, rule) for rule in RULES
    ]
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures),
            "failed_rules": concat_ws(",", *failed_rule_names),
            "policy": lit(policy.version),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count, per ``rule``, the failing documents and the extra documents and words ``policy`` would keep without it.

    ``always_with`` is the bitmask of rules failed by every document that fails this rule, which helps identify
    redundant rules. Empty input returns no rows.
    """
    failures, bit = col("failures"), col("bit")
    rules = array(
        *[
            struct(lit(rule).alias("rule"), lit(rules_to_bitmask([rule])).alias("bit"))
            for rule in RULES
        ]
    )
    fails_rule = failures.bitwiseAND(bit) != 0
    is_regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(bitwise_not(bit))
    )
    return (
        _aggregate_by_failure_mask(rule_results)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            _sum_where("documents", fails_rule).alias("failing_documents"),
            _sum_where("documents", is_regained).alias("regained_documents"),
            _sum_where("words", is_regained).alias("regained_words"),
            bit_and(when(fails_rule, failures)).alias("always_with"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` by ``kept_before`` (``old`` policy) and ``kept_after`` (``new`` policy)."""
    failures = col("failures")
    kept_flags = [
        old.keeps(failures).alias("kept_before"),
        new.keeps(failures).alias("kept_after"),
    ]
    totals = [F.sum(col_name).alias(col_name) for col_name in ("documents", "words")]
    return _aggregate_by_failure_mask(rule_results).groupBy(*kept_flags).agg(*totals)


def _aggregate_by_failure_mask(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_where(col_name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are prefiltered by hash, which leaves few candidates in most texts. Only those are compared as strings.
    """

    def window_hash(start: Column) -> Column:
        return F.hash(*[get(words, start + offset) for offset in range(_WINDOW_WORDS)])

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        window = array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, idx: start - get(starts, idx - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    def count_from_hashes(hashes: Column) -> Column:
        keys = transform(
            hashes,
            lambda hash_value, start: shiftleft(hash_value.cast("long"), 32) + start,
        )
        candidates = transform(
            _filter_duplicate_entries(keys, lambda key: shiftright(key, 32)),
            decode_window,
        )
        starts = sort_array(
            _filter_duplicate_entries(
                candidates, lambda candidate: candidate["window"]
            )["start"]
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            evaluate_once(starts, count_covered_words),
        ).otherwise(0)

    all_hashes = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window_hash)
    return when(
        size(words) > _WINDOW_WORDS, evaluate_once(all_hashes, count_from_hashes)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_entries, idx + offset)) for offset in (-1, 1)
            )
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return evaluate_once(sort_array(entries), keep_adjacent_duplicates)
