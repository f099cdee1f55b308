"""Tests for link extraction and selection. The pages are synthetic, and many have deliberately malformed HTML."""

import random
import re
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cropledger.functions import markup
from cropledger.functions.markup import extract_hrefs_under_heading
from cropledger.functions.urls import resolve_url
from cropledger.plans.download import links
from tests.rows import FILES_URL, make_page
from tests.support import utc_timestamp, append_rows, month, select_sorted

# Examples from RFC 3986, section 5.4, plus a few with empty components.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http:g",
    "g//h/../i?": "http://a/b/c/g//i?",
    "HTTPS://B/x/../%7Eé#": "HTTPS://B/%7Eé#",
}

SCOPE_CASES = {
    "<p>Intro<h2>Releases</h2><p><a href=yes></a><h2>About</h2><a href=no>": ["yes"],
    "<h2>Latest<a href=no></a><h2>Releases</h2><a href=yes>": ["yes"],
    "<title><a href=no></title><textarea><a href=no></TEXTAREA><a href=yes>": ["yes"],
    "<a href=no><h2>Releases</h2><a href=yes></a><h2>About</h2><a href=no>": ["yes"],
    "<div><H2 id='x'>\n<b>RELEASES</b>&nbsp;</H2><A HREF='yes'>t</A></div><a href=no>": [
        "yes"
    ],
    "<h2>Releases</h2><div><h2>May</h2><a href=yes></a></div><a href=too></a><h2></h2><a href=no>": [
        "yes",
        "too",
    ],
    "<h2>Releases</h2><br><img src=x><a href=yes></a><h2>Releases</h2><a href=no>": [
        "yes"
    ],
    "<main><h2>Releases</h2><ul><li><a href=yes><li>t</ul></b><a href=too></main><a href=no>": [
        "yes",
        "too",
    ],
    "<!-- <h2>Releases</h2><a href=no> --><a href=yes></a><h2>All releases</h2><a href=too>": [
        "yes",
        "too",
    ],
    "<script>'<h2>Releases</h2><a href=no>'</SCRIPT ><style><a href=no></style><a href=yes>": [
        "yes"
    ],
    "<a title='<h2>Releases</h2>' data-href=no\n href = \"yes\" href=no><a name=no><a href>": [
        "yes",
        "",
    ],
    "<a href='a?b=1&amp;c=&#50;&copy=3&eacute;'> 1 < 2 <a href=b/>t</a>": [
        "a?b=1&c=2&copy=3é",
        "b/",
    ],
    "<h2>Releases</h2><a href=yes></a><a href='cut off><a href=no>": ["yes"],
    "<h2>Releases</h2><a href=yes></a><!-- cut off <a href=no>": ["yes"],
    "<a href=no></a><h2>Releases": [],
    "": [],
}


def reference_resolve_url(base: str, href: str) -> str:
    """Resolve a URL with the RFC 3986 algorithm. Parsed components keep their delimiters."""
    url_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
    )
    base_scheme, base_authority, base_path, base_query, _ = url_pattern.match(
        base
    ).groups("")
    scheme, authority, path, query, fragment = url_pattern.match(href).groups("")
    if not (scheme or authority or path):
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not (scheme or authority):
        authority = base_authority
        path = (
            path if path.startswith("/") else f"{base_path.rpartition('/')[0]}/{path}"
        )
    segments = []
    while path:
        if dot_segment := re.match(r"\.\.?(/|\Z)", path):
            path = path[dot_segment.end() :]
        elif dot_segment := re.match(r"/\.(\.?)(/|\Z)", path):
            path = "/" + path[dot_segment.end() :]
            segments = segments[:-1] if dot_segment[1] else segments
        else:
            segments.append(re.match("/?[^/]*", path)[0])
            path = path[len(segments[-1]) :]
    return (scheme or base_scheme) + authority + "".join(segments) + query + fragment


def test_resolve_url_matches_reference_on_random_urls(spark):
    rng = random.Random(9)
    tokens = ["/", "/", "/", ".", "..", "a", "é", "%2E", "?", "#", ":", "x:", " "]
    suffixes = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(10_000)]
    pairs = [
        (f"http://host{base}", href)
        for base, href in zip(suffixes[::2], suffixes[1::2], strict=True)
    ]
    resolved_df = spark.createDataFrame(pairs, "base string, href string").withColumn(
        "url", resolve_url("base", "href")
    )
    assert select_sorted(resolved_df, "*") == sorted(
        (*pair, reference_resolve_url(*pair)) for pair in pairs
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    hrefs_df = spark.createDataFrame([(href,) for href in RFC_EXAMPLES], "href string")
    assert (
        dict(hrefs_df.select("href", resolve_url(lit(RFC_BASE), "href")).collect())
        == RFC_EXAMPLES
    )
    assert (
        spark.range(1).select(resolve_url(lit("http://a?q=/x"), lit("g"))).first()[0]
        == "http://a/g"
    )


def test_releases_section_respects_element_nesting(spark):
    pages_df = spark.createDataFrame([(html,) for html in SCOPE_CASES], "html string")
    assert (
        dict(
            pages_df.select(
                "html", extract_hrefs_under_heading("html", "Releases")
            ).collect()
        )
        == SCOPE_CASES
    )


def test_web_page_links_match_stdlib_html_parser(spark, sample_dir):
    class HrefParser(HTMLParser):
        def __init__(self, html: str):
            super().__init__()
            self.hrefs = []
            self.feed(html)

        def handle_starttag(self, tag, attrs):
            self.hrefs += [
                value for name, value in attrs if (tag, name) == ("a", "href")
            ]

    expected = [
        (
            row["page_id"],
            link_no,
            href,
            row["url"] and reference_resolve_url(row["url"], href),
        )
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
        for link_no, href in enumerate(HrefParser(row["html"] or "").hrefs, start=1)
    ]
    assert select_sorted(links.web_page_links(spark, sample_dir), "*") == sorted(
        expected
    )


def test_links_resolve_only_against_http_base_urls(spark, data_dir):
    urls = ["https://a.example/b/c", "ftp://a.example/", None]
    pages = [
        {"page_id": n, "url": url, "html": "<a href=d>"} for n, url in enumerate(urls)
    ]
    append_rows(data_dir, "pages", [*pages, {"page_id": 9, "url": urls[0]}])
    assert select_sorted(
        links.web_page_links(spark, data_dir), "page_id", "link_url"
    ) == [
        (0, "https://a.example/b/d"),
        (1, None),
        (2, None),
    ]


def test_release_links_use_latest_successful_fetch(spark, data_dir):
    successful_page = make_page(
        "2020-01", "a.TXT", "b.pdf", "c.xls", "a.TXT", fetched_at=utc_timestamp(5)
    )
    failed_pages = [
        make_page("2020-01", "e.txt", fetched_at=utc_timestamp(9), http_status=503),
        make_page("2020-01", html=None, fetched_at=utc_timestamp(9)),
    ]
    append_rows(
        data_dir,
        "listing_pages",
        [
            successful_page,
            successful_page,
            make_page("2020-01", "old.txt"),
            *failed_pages,
        ],
    )
    assert select_sorted(
        links.release_links(spark, data_dir), "kind", "link_no", "link_url"
    ) == [
        ("txt", 1, f"{FILES_URL}/a.TXT"),
        ("txt", 2, f"{FILES_URL}/a.TXT"),
        ("xls", 1, f"{FILES_URL}/c.xls"),
    ]


def test_classifies_file_names_and_validates_report_month(spark, data_dir):
    expected = [
        ("bulletin-03-10-1999.xls", "long", True),
        ("bulletin-03-10-1999_corn.txt", "other", True),
        ("bulletin-03-10-1999_cotton.txt", "long", True),
        ("bulletin-04-10-1999.txt", "long", False),
        ("bulletin0399_cotton.txt", "other", False),
        ("bulletin0399v12.txt", "short", False),
        ("latest.xls", "latest", True),
        ("latest_cotton.txt", "other", False),
    ]
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("1999-03", *(name.upper() for name, _, _ in expected))],
    )
    checks_df = links.link_month_check(spark, data_dir).filter("crop = 'cotton'")
    assert select_sorted(checks_df, "file_name", "name_form", "belongs") == expected


def test_overrides_take_precedence_over_name_patterns_and_only_selected_links_are_validated(
    spark, data_dir
):
    cases = {
        "1995-01": (["a1995.txt"], "override_missing", None),
        "1996-02": (["bulletin-02-01-1996.txt", "b1996.txt"], "override", "b1996.txt"),
        "2010-12": (
            ["bulletin1210.txt", "bulletin1210.xls"],
            "suppressed",
            "bulletin1210.xls",
        ),
        "2020-01": (
            ["readme.txt", "bulletin0120.txt", "bulletin-01-09-2020.txt"],
            "long",
            "bulletin-01-09-2020.txt",
        ),
        "2020-02": (
            ["bulletin0120.txt", "bulletin0220.txt", "latest.xls"],
            "short",
            "latest.xls",
        ),
        "2020-03": (["readme.txt", "latest.txt"], "first", None),
        "2020-04": ([], "no_links", None),
    }
    append_rows(
        data_dir,
        "listing_pages",
        [make_page(year_month, *files) for year_month, (files, _, _) in cases.items()],
    )
    assert select_sorted(
        links.text_link_choice(spark, data_dir).filter("crop = 'cotton'"),
        "report_month",
        "reason",
    ) == [(month(year_month), reason) for year_month, (_, reason, _) in cases.items()]
    sources_df = links.source_choice(spark, data_dir).filter("crop = 'cotton'")
    assert select_sorted(sources_df, "report_month", "link_url", "unverified") == [
        (
            month(year_month),
            selected_file and f"{FILES_URL}/{selected_file}",
            selected_file and selected_file == "latest.xls",
        )
        for year_month, (_, _, selected_file) in cases.items()
    ]


def test_parses_two_megabytes_of_unclosed_tags_within_time_limit():
    start_time = time.process_time()
    nodes = markup._parse_nodes(
        "<li>x</b>" * 150_000 + "<h2><b>" * 100_000 + "<a href=last>"
    )
    assert markup._collect_hrefs(markup._find_section_nodes(nodes, "releases")) == [
        "last"
    ]
    assert time.process_time() - start_time < 20
