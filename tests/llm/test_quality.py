from collections import Counter

from pairloom.llm.quality import QualityRules, Rule
from pairloom.llm.queries import quality_verdicts, read_table
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_python_reference(spark, rng):
    fragments = ["a ", "a ", "a ", "b ", "b\n", "A\t", "é#\n", " \n", "<🙂>\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 9)], k=n % 90))
        for n in range(400)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    result_df = QualityRules().judge(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = Counter((doc_id, *reference_base_metrics(text)) for doc_id, text in rows)
    assert collect_row_counts(result_df, "doc_id", *BASE_METRIC_COLUMNS) == expected


def test_each_rule_rejects_violating_documents(spark, rng):
    clean_text = generate_text(rng, 100)
    repeated_phrase = generate_text(rng, 15)
    lines = [generate_text(rng, 5) for _ in range(8)]
    cases = {
        clean_text: "",
        generate_text(rng, 20): "",
        generate_text(rng, 19): "too_short",
        f"{repeated_phrase} {generate_text(rng, 70)} {repeated_phrase}": "",
        f"{repeated_phrase} {generate_text(rng, 69)} {repeated_phrase}": "repetition",
        f"{clean_text} {'x' * 2000}": "word_length",
        clean_text.replace(" the ", " the ### "): "symbols",
        f"{clean_text.upper()} of the and": "shouting",
        " ".join(word for word in clean_text.split() if len(word) > 3): "stop_words",
        # The insults are synthetic test data.
        f"Idiot, {clean_text} moron.": "abuse",
        f"{clean_text} moron.": "",
        "\n".join([clean_text, *["menu"] * 6]): "repeated_lines",
        "\n".join(f"- {line}" for line in lines): "bullet_lines",
        "\n".join(f"{line}... " for line in lines): "ellipsis_lines",
    }
    result_rows = (
        QualityRules().judge(make_documents_df(spark, list(enumerate(cases)))).collect()
    )
    assert {row.text: ",".join(row.failed_rules) for row in result_rows} == cases
    assert all(row.kept == (not row.failed_rules) for row in result_rows)


def test_word_list_matching_ignores_case_and_trailing_punctuation(spark, rng):
    clean_text = generate_text(rng, 100)
    # The insults are synthetic test data.
    insults = ["IDIOT", "moron?", "loser!!", "fool;", "Jerk:", "scum...", "sTuPiD…"]
    cases = {f"{word} {clean_text} {word}": (25, 2, ["abuse"]) for word in insults}
    cases[clean_text.title()] = (25, 0, [])
    cases[f"{clean_text} THE it, this?! FÜR À"] = (30, 0, [])
    cases[f"{clean_text} idiotic fool.proof oxymoron? ..."] = (25, 0, [])
    result_rows = (
        QualityRules().judge(make_documents_df(spark, list(enumerate(cases)))).collect()
    )
    actual = {
        row.text: (row.n_stop_words, row.n_abusive_words, row.failed_rules)
        for row in result_rows
    }
    assert actual == cases


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None), (None, "a")])
    )
    rules = QualityRules([Rule("length", "n_words", at_least=1, at_most=2)], (), ())
    assert collect_row_counts(rules.filter(docs_df)) == collect_row_counts(
        docs_df.where("text IN ('a', 'a b')")
    )


def test_plan_splits_text_once_without_shuffles_or_python_udfs(spark, sample_dir):
    plan = physical_plan(quality_verdicts(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"\S+") == 1


def test_verdicts_agree_with_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    result_pdf = (
        QualityRules()
        .judge(docs_df.join(labels_df, "doc_id"))
        .where("n_words >= 20")
        .toPandas()
    )
    assert result_pdf.query("quality == 1 and toxic == 0").kept.mean() > 0.99
    assert result_pdf.query("quality == 0").kept.mean() < 0.05
    # A word list cannot detect toxic documents whose insults are out of vocabulary.
    assert result_pdf.query("toxic == 1 and n_abusive_words > 0").kept.mean() == 0
