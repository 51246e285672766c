"""Tests for URL filtering, using synthetic URLs and pages."""

from pyspark.sql.functions import col

from hirelake.llm import queries
from hirelake.llm.url_filter import classify_urls, looks_like_junk
from hirelake.schemas import BOOLEAN, LONG, TEXT, build_schema
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, evaluate, rows, read_table_rows

PAGES_SCHEMA = build_schema(page_id=LONG, url=TEXT, label=BOOLEAN)


def run_url_filter(spark, records):
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, records))
    return classify_urls(pages_df, col("label"), queries.URL_RULES)


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 3000
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        (
            "http://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        ("http://a.net:80" + deep_path, "a.net:80", deep_path, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    columns = ["host", "path", "rule", "verdict"]
    actual_df = run_url_filter(spark, [(None, url) for url, *_ in cases])
    assert_same_rows(
        actual_df.select(columns), [dict(zip(columns, case[1:])) for case in cases]
    )


def test_labels_propagate_to_urls_with_same_template(spark):
    labelled = [
        (f"//shop.test/{section}/item-{letter}{section}", section == "tag")
        for section in (
            "news",
            "blog",
            "help",
            "shop",
            "team",
            "jobs",
            "press",
            "legal",
            "tag",
        )
        for letter in "abcdefghijklmnopqrst"
    ]
    labelled += [(f"//farm.test/p/{n}.html", True) for n in range(12)]
    labelled += [(f"//example.net/en/{n}", True) for n in range(12)] + [
        ("//rare.test/1", True)
    ]
    cases = {
        "//shop.test/tag/unseen": ("/tag/*", "block"),
        "//shop.test/blog/unseen/": ("/*/*", "allow"),
        "//farm.test/p/777.html": ("/p/<number>.html", "block"),
        "//example.net/en/777": ("/en/<number>", "allow"),
        "//rare.test/2": ("/*", "allow"),
        "//other.test/tag/unseen": ("/*/*", "allow"),
    }
    pages = [(url, None) for url in cases] + labelled
    actual_df = run_url_filter(
        spark, [(n, f"http:{url}", label) for n, (url, label) in enumerate(pages)]
    )
    unlabelled_rows = rows(actual_df.orderBy("page_id"))[: len(cases)]
    assert [(row["template"], row["verdict"]) for row in unlabelled_rows] == list(
        cases.values()
    )


def test_empty_input_produces_no_verdicts(spark):
    assert rows(run_url_filter(spark, [])) == []


def test_junk_detection_uses_only_visible_text(spark):
    cases = {
        "<script>a | b | c | d</script><p>Plain words &amp; the UNESCO report.</p>": False,
        "<p>BUY!! NOW!! cheap</p>": True,
        "<p>one | two | three</p>": True,
        "<p>" + "deal " * 9: True,
        "<style>p {}": None,
        None: None,
    }
    assert evaluate(spark, looks_like_junk, cases) == list(cases.values())


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    actual_by_id = {
        row["page_id"]: row for row in rows(queries.url_verdicts(spark, sample_dir))
    }
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for page in read_table_rows(sample_dir, "pages"):
        row = actual_by_id.pop(page["page_id"])
        assert f"://{row['host']}{row['path']}".lower() in page["url"].lower()
        assert (
            row["verdict"] == verdict_by_rule.get(row["rule"], "allow")
            and 0 <= row["purity"] <= 1
        )
    assert not actual_by_id
