import hashlib
import random
import re
from collections import Counter, defaultdict

from musterbook.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.plans import find_plan_operators, physical_plan
from tests.support.rows import collect_by_key, collect_tuples

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c a b c\n#<>\n \n \n#<>\n#<>\r\na a a a"),
        (2, random_text(0, 49)),
        (3, random_text(0, 50)),
        (4, half_repeated),
        (5, half_repeated.replace(random_text(2, 30), random_text(2, 29))),
    ]
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    actual = result_df.select("doc_id", "text", "_key", *MEASURES, "kept").collect()
    expected = [
        (
            *row[:2],
            "mine",
            *reference_measures(row[1]),
            not reference_measures(row[1])[-1],
        )
        for row in rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert [reference_measures(text)[-1] for _, text in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]


def test_removes_boilerplate_only_above_both_per_host_thresholds(spark):
    notices = ("Accept our Cookies!", "accept  our cookies")

    def make_host_rows(host, first_id, n_with_notice, n_docs):
        return [
            (
                first_id + n,
                f"{notices[n % 2]}\n" * (n < n_with_notice)
                + f"{random_text(first_id + n, 60)}\n--",
                host,
            )
            for n in range(n_docs)
        ]

    rows = (
        make_host_rows("over", 0, 6, 6)
        + make_host_rows("at", 100, 5, 6)
        + make_host_rows("big", 200, 6, 12)
    )
    rows += make_host_rows(None, 300, 6, 6)
    thresholds = QualityThresholds(max_line_share=0.5)
    rows_by_id = collect_by_key(
        apply_quality_rules(documents(spark, rows), limits=thresholds), "doc_id"
    )
    assert {n for n, row in rows_by_id.items() if row.removed_lines} == {
        *range(6),
        *range(300, 306),
    }
    assert (rows_by_id[0].text, rows_by_id[0].removed_lines) == (
        f"{random_text(0, 60)}\n--",
        [0],
    )
    assert all(row.kept for row in rows_by_id.values())


def test_rejects_depleted_documents_but_not_exact_duplicates(spark):
    footer = random_text("footer", 60)
    rows = [(n, f"{random_text(n, 80)}\n{footer}", "a") for n in range(6)]
    rows += [(10, f"{footer}\n{random_text(10, 40)}", "a"), (11, footer, "a")]
    rows += [(20 + n, random_text("copy", 60), "a") for n in range(30)]
    result_df = apply_quality_rules(documents(spark, rows))
    assert sorted(
        collect_tuples(result_df.where("NOT kept"), "doc_id", "depleted", "text")
    ) == [
        (10, True, random_text(10, 40)),
        (11, True, ""),
    ]


def test_one_document_per_near_duplicate_group_retains_its_lines(spark):
    article = "\n".join(random_text(f"line {n}", 20) for n in range(5))
    rows = [(n, f"{article}\nSeen {n} times", "a") for n in range(6)]
    (retained_row,) = (
        apply_quality_rules(documents(spark, rows)).where("kept").collect()
    )
    assert retained_row.text == rows[retained_row.doc_id][1]


def test_line_removal_matches_reference(spark):
    rng = random.Random(1)
    line_pool = ["", "--", *(random_text(n, 3 + n % 5 * 9) for n in range(45))]

    def generate_text():
        lines = rng.choices(line_pool, range(len(line_pool), 0, -1), k=rng.randrange(6))
        return "\n".join(rng.choice([line, f" {line.upper()}!"]) for line in lines)

    def normalize(line):
        return "".join(filter(str.isalnum, line.lower()))

    def is_depleted(text, removed_lines):
        lengths = [len(line) for line in text.split("\n")]
        remaining_chars = sum(lengths) - sum(lengths[i] for i in removed_lines)
        return bool(removed_lines) and (
            remaining_chars < 100 or 2 * remaining_chars < sum(lengths)
        )

    rows = [(n, generate_text(), rng.choice(["a", "a", None])) for n in range(150)] * 2
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalize, text.split("\n"))):
            texts_by_host_line[host, line].add(text)

    def find_frequent_lines(text, host):
        texts_per_line = enumerate(
            texts_by_host_line[host, normalize(line)] for line in text.split("\n")
        )
        return {i: texts for i, texts in texts_per_line if len(texts) > 5}

    def select_canonical(texts, host):
        if all(is_depleted(text, find_frequent_lines(text, host)) for text in texts):
            return min(texts, key=lambda text: hashlib.md5(text.encode()).digest())

    expected = []
    for doc_id, text, host in rows:
        removed_lines = [
            i
            for i, texts in find_frequent_lines(text, host).items()
            if select_canonical(texts, host) != text
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        )
        expected.append(
            (doc_id, cleaned_text, removed_lines, is_depleted(text, removed_lines))
        )
    result_df = apply_quality_rules(documents(spark, rows))
    assert sorted(
        collect_tuples(result_df, "doc_id", "text", "removed_lines", "depleted")
    ) == sorted(expected)


def test_plan_has_no_python_udfs_and_computes_flags_without_shuffling_text(
    spark, configure, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    shuffles = find_plan_operators(result_df.drop("text"), "Exchange")
    assert shuffles and not any(" text#" in shuffle for shuffle in shuffles)
    assert physical_plan(result_df.where("kept")).count("sort_array") == 1
