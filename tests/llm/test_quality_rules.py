"""Test quality metrics against a pure-Python reference, and policies and ablations against the failure bitmask."""

import random
from collections import Counter
from dataclasses import replace

from duebook.llm import queries
from duebook.llm.corpus import read_table
from duebook.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    compare_policies,
    rules_to_bitmask,
    evaluate_rules,
)
from duebook.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_corpus_df,
    generate_words,
    generate_sentences,
)
from tests.support import collect_rows

CLEAN_TEXT = generate_sentences(0, 200)
LINES = [generate_sentences(n, 9) for n in range(20)]
# Synthetic texts, each keyed by the rule it is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": "Too short.",
    "repeated_windows": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbol_heavy": CLEAN_TEXT.replace("a ", "a### "),
    "repeated_lines": "\nRead more.\n".join(LINES),
    "short_words": " ".join(CLEAN_TEXT),
    "long_words": CLEAN_TEXT.replace(" ", "").replace(".", ". "),
    "shouting": CLEAN_TEXT.upper(),
    "exclaiming": CLEAN_TEXT.replace(" ", "! "),
    "few_letters": " ".join(f"{n}.5" for n in range(200)),
    "small_vocabulary": " ".join(generate_words(0, 200, vocabulary=20)),
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "cut_off_lines": "…\n".join(LINES),
    "no_sentences": CLEAN_TEXT.replace(".", ""),
    "short_lines": CLEAN_TEXT.replace(" ", "\n"),
    "broken_encoding": CLEAN_TEXT.replace("e", "�"),
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
}


def test_repeated_word_count_matches_brute_force_ngram_count(spark):
    rng = random.Random(0)
    texts = [
        rng.choices(["a", "A", "b", "ab"][: 2 + n % 3], k=n % 70) for n in range(400)
    ]
    # Include enough distinct n-grams to cause hash collisions.
    texts.append([str(n) for n in range(300_000)] + ["7", "8", "9", "10", "11"])
    expected = []
    for doc_id, words in enumerate(texts):
        ngrams = list(zip(*[words[start:] for start in range(5)]))
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        expected.append((doc_id, len(repeated_positions)))
    assert (
        collect_rows(
            evaluate_rules(make_documents_df(spark, map(" ".join, texts))),
            "doc_id",
            "n_repeat_words",
        )
        == expected
    )


def test_each_rule_sets_its_failure_bit_and_clean_text_sets_none(spark):
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    decisions_df = apply_policy(
        evaluate_rules(
            make_documents_df(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT])
        )
    )
    *low_quality_rows, clean_row = decisions_df.orderBy("doc_id").collect()
    for bit, (rule, row) in enumerate(zip(RULES, low_quality_rows)):
        assert row.failures >> bit & 1 and rule in row.failed_rules.split(","), rule
    assert (clean_row.failures, clean_row.kept, clean_row.policy) == (
        0,
        True,
        "standard-1",
    )


def test_ablations_and_comparisons_match_applying_each_policy(spark):
    rule_results_df = materialize(
        evaluate_rules(
            make_documents_df(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, None])
        )
    )

    def count_kept(policy):
        return rule_results_df.filter(policy.keeps(rule_results_df.failures)).count()

    ablations = {
        row.rule: row for row in compute_rule_ablations(rule_results_df).collect()
    }
    for rule in RULES:
        remaining_rules = {
            severity: tuple(set(getattr(STANDARD_POLICY, severity)) - {rule})
            for severity in ("fatal", "minor")
        }
        assert ablations[rule].regained_documents == count_kept(
            replace(STANDARD_POLICY, **remaining_rules)
        ) - count_kept(STANDARD_POLICY)
    assert (
        ablations["shouting"].regained_words,
        ablations["shouting"].always_with,
    ) == (200, rules_to_bitmask(["shouting"]))
    assert (
        count_kept(BASE_POLICY)
        > count_kept(STANDARD_POLICY)
        > count_kept(STRICT_POLICY)
        == 1
    )
    assert collect_rows(
        compare_policies(rule_results_df, STANDARD_POLICY, STRICT_POLICY).drop("words")
    ) == [
        (False, False, 18 - count_kept(STANDARD_POLICY)),
        (True, False, count_kept(STANDARD_POLICY) - 1),
        (True, True, 1),
    ]
    assert compute_rule_ablations(rule_results_df.limit(0)).isEmpty()


def test_duplicate_and_null_id_rows_are_evaluated_independently(spark):
    decisions_df = apply_policy(
        evaluate_rules(
            make_corpus_df(
                spark, "documents", [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, None)]
            )
        )
    )
    assert collect_rows(decisions_df, "doc_id", "n_words", "kept") == [
        (None, 0, False),
        (1, 200, True),
        (1, 200, True),
    ]


def test_standard_policy_agrees_with_quality_labels_when_base_rules_pass(
    spark, sample_source
):
    decisions_df = queries.rule_verdicts(spark, sample_source).join(
        read_table(spark, sample_source, "labels"), "doc_id"
    )
    outcome_counts = Counter(
        collect_rows(decisions_df, "base_failed", "quality", "kept")
    )
    assert (
        outcome_counts[True, 0, True]
        == outcome_counts[True, 1, True]
        == outcome_counts[False, 1, False]
        == 0
    )
    assert outcome_counts[False, 0, False] > 10 * outcome_counts[False, 0, True]
