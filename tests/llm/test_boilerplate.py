import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import create_df, random_text, uses_python_workers
from tillhouse.llm import web_pages
from tillhouse.llm.boilerplate import remove_boilerplate

PAGES_SCHEMA = "page_id long, text string, host string"


def run_remove_boilerplate(spark, rows, **options) -> dict:
    result_df = remove_boilerplate(
        create_df(spark, rows, PAGES_SCHEMA), F.col("host"), **options
    )
    assert not uses_python_workers(result_df)
    return {row.page_id: row.text for row in result_df.collect()}


def reference_remove_boilerplate(
    rows: list[tuple], max_share: float, min_pages: int
) -> dict:
    pages_per_host = Counter(host for _, _, host in rows)
    doc_freq = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(str.strip, text.split("\n")))
        if line
    )
    boilerplate = {
        key
        for key, count in doc_freq.items()
        if count >= min_pages and count / pages_per_host[key[0]] > max_share
    }
    return {
        page_id: "\n".join(
            line for line in text.split("\n") if (host, line.strip()) not in boilerplate
        )
        for page_id, text, host in rows
    }


def test_cleaned_text_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_line() -> str:
        return rng.choice(["", " ", "\t"]) + rng.choice(
            ["", f"line {int(rng.expovariate(0.1))}"]
        )

    hosts = rng.choices(["hot", "mid", "tiny", None], [60, 25, 1, 14], k=400)
    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 16))), host)
        for n, host in enumerate(hosts)
    ]
    assert run_remove_boilerplate(
        spark, rows, max_share=0.2, min_pages=3
    ) == reference_remove_boilerplate(rows, 0.2, 3)


def test_counts_lines_per_site_and_keeps_lines_at_max_share(spark):
    rows = [(n, f"Menu\nown {n}" if n < 3 else f"own {n}", "small") for n in range(5)]
    rows += [(n, "Menu\nMenu" if n < 13 else None, "large") for n in range(10, 16)]
    assert run_remove_boilerplate(spark, rows, max_share=0.5) == {
        **{n: f"own {n}" for n in range(5)},
        **{n: text for n, text, _ in rows[5:]},
    }


def test_count_copies_false_deduplicates_line_and_site_counts(spark):
    rows = [(n, "Menu\nstory", "site") for n in range(20)]
    rows += [
        (20, "Menu\nAd\na", "site"),
        (21, "Menu\nAd\nb", "site"),
        (22, "Ad\nc", "site"),
        (23, None, "site"),
    ]
    assert run_remove_boilerplate(spark, rows, max_share=0.5, count_copies=False) == {
        **dict.fromkeys(range(20), "story"),
        20: "a",
        21: "b",
        22: "c",
        23: None,
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "\n".join(random_text(n, 3) for n in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "Footer"),
        (3, "Footer"),
        (None, f"Footer\r\n{long_text}\nFooter"),
    ]
    pages = create_df(
        spark,
        [(*row, None, "mine", "too") for row in rows],
        f"{PAGES_SCHEMA}, lines string, site string",
    )
    actual = remove_boilerplate(pages, F.col("host")).collect()
    assert Counter(
        (row.page_id, row.text, row.removed_lines, row.lines, row.site)
        for row in actual
    ) == {
        (1, None, 0, "mine", "too"): 1,
        (2, "", 0, "mine", "too"): 1,
        (3, "", 1, "mine", "too"): 2,
        (None, long_text, 2, "mine", "too"): 1,
    }


def test_empty_input_returns_empty_result(spark):
    assert run_remove_boilerplate(spark, []) == {}


def test_extracts_host_and_visible_text_from_web_pages(spark):
    # These URLs, including the embedded password, are fake test data.
    pages = [
        (
            "https://Shop.Example.org/a?b",
            "<title>t</title><ul><li><a href='/'>Home</a></li></ul><p>a <b>b</b><br>c",
        ),
        (
            "http://user:secret@example.org:8080",
            '<script>var t="</p>";</script><!-- note -->1 < 2<style>p{}',
        ),
        ("no address", ""),
        (None, None),
    ]
    pages_df = create_df(spark, pages, "url string, html string")
    actual = pages_df.select(
        web_pages.host(F.col("url")), web_pages.extract_visible_text(F.col("html"))
    ).collect()
    assert set(map(tuple, actual)) == {
        ("shop.example.org", "Home\na b\nc"),
        ("example.org", "1 < 2"),
        (None, ""),
        (None, None),
    }
