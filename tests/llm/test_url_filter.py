import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pairloom.llm.bloom_cascade import BloomCascade
from pairloom.llm.queries import URL_RULES, url_verdicts
from pairloom.llm.url_filter import (
    MAX_RULES_PER_CASCADE,
    classify_urls,
    create_rule_table,
)
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_documents_df,
    lower,
    collect_row_counts,
    with_conflicting_columns,
)

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "http://org",
        "http://org/",
        "http://org?a/b",
    ),
    *(
        "x://WWW.Example.ORG/en/12#/es/",
        "http://badexample.org/es/",
        "http://É.com/DE/",
    ),
    *(
        "http://a.com:80/de/",
        "http://.com/fr/\n",
        "?u=a://com/de/://org/",
        "http://a.org./",
    ),
    f"http://{'a.' * 20_000}example.org/es/{'x' * 100_000}",
]


def reference_url_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("per_cascade", [MAX_RULES_PER_CASCADE, 25])
def test_verdicts_match_brute_force_reference(spark, rng, per_cascade):
    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))

    def generate_path():
        return "/".join(["", *rng.choices(["", "x", "y", "xy"], k=rng.randrange(4))])

    rules = [
        *URL_RULES,
        *(
            (rng.choice(["allow", "block"]), generate_host(), generate_path())
            for _ in range(40)
        ),
    ]
    rules += [("allow", "b.b", "/y"), ("block", "b.b", "/y")]
    urls = EDGE_CASE_URLS + [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?/x'])}"
        for _ in range(1500)
    ]
    rows = [*enumerate(urls), (None, urls[-1]), (None, urls[-1])]
    pages_df = with_conflicting_columns(
        make_documents_df(spark, rows, ["page_id", "url"])
    )
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, rules), max_rules_per_cascade=per_cascade
    )
    expected = Counter(
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in rows
    )
    assert (
        collect_row_counts(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_bloom_cascade_corrects_first_level_false_positives(spark):
    universe_df = spark.range(200_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 50 == 0
    key = col("key")
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df, 200_000)
    outcome_counts = collect_row_counts(
        universe_df,
        is_member,
        cascade.contains(key),
        cascade.levels[0].may_contain(key),
    )
    assert outcome_counts.keys() == {
        (True, True, True),
        (False, False, True),
        (False, False, False),
    }
    assert len(cascade.levels) >= 3
    assert (
        8 * sum(len(level.words) for level in cascade.levels)
        < 3 * outcome_counts[True, True, True]
    )


def test_ignores_incomplete_rules_and_rejects_malformed_rules(spark):
    pages_df = make_documents_df(spark, [(1, "http://a.org/x")], ["page_id", "url"])
    incomplete_rules_df = create_rule_table(
        spark, [(None, "org", "/"), ("allow", None, "/")]
    )
    classified_df = classify_urls(pages_df, incomplete_rules_df, default="block")
    assert collect_row_counts(classified_df, "rule", "verdict") == {(None, "block"): 1}
    with pytest.raises(ValueError, match="malformed"):
        classify_urls(pages_df, create_rule_table(spark, [("deny", "org", "/")]))


def test_plan_has_no_join_shuffle_python_udf_or_html_column(spark, sample_dir):
    plan = physical_plan(url_verdicts(spark, sample_dir))
    assert not re.search("Join|Exchange|Python|html", plan)
