"""Extract report links from listing pages and select one download link per crop and month.

Each page's HTML is reduced to its few report links in the scan stage, before any shuffle. Link
selection then uses array expressions within the page's row.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    inline_outer,
    lit,
    posexplode,
    try_element_at,
    when,
)

from cropledger.domain import CROPS, MONTH_KEY, REPORT_NAME
from cropledger.functions.markup import extract_hrefs, extract_hrefs_under_heading
from cropledger.functions.urls import resolve_url
from cropledger.operators.ranking import get_latest_per_key

PAGE_KEY = ["series_id", "report_month"]
FILE_KINDS = ("txt", "xls")

# The heading above the links for the page's month. Every page also links to the latest release elsewhere.
RELEASES_HEADING = "Releases"

# Known report file name formats, in lowercase: NAME-MM-DD-YYYY, NAMEMMYY with an optional
# version, and a generic name. A text file with a long name may also end in _CROP.txt.
_LONG_NAME_PATTERN = rf"\A{REPORT_NAME}-(\d\d)-\d\d-(\d\d\d\d)\.(?:txt|xls)\z"
_SHORT_NAME_PATTERN = rf"\A{REPORT_NAME}(\d\d)(\d\d)(?:v\d+)?\.(?:txt|xls)\z"
_GENERIC_NAME_PATTERN = r"\Alatest\.(?:txt|xls)\z"


class LinkOverride(NamedTuple):
    """Override that selects a month's text link by position. A ``link_no`` of None suppresses the text link."""

    report_month: date
    crops: tuple[str, ...]
    link_no: int | None


# Months where selecting by file name would pick the wrong link.
TEXT_LINK_OVERRIDES = (
    LinkOverride(date(1995, 1, 1), CROPS, 2),
    LinkOverride(date(1995, 3, 1), CROPS, 2),
    LinkOverride(date(1996, 1, 1), ("cotton",), 2),
    LinkOverride(date(1996, 2, 1), ("cotton",), 2),
    LinkOverride(date(1996, 3, 1), ("cotton",), 2),
    LinkOverride(date(1996, 4, 1), ("cotton",), 2),
    LinkOverride(date(2008, 10, 1), ("cotton",), 3),
    LinkOverride(date(2009, 9, 1), CROPS, 2),
    LinkOverride(date(2010, 12, 1), CROPS, None),
)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract all links from arbitrary web pages in document order. URLs are resolved only for http(s) pages."""
    links = pages.select(
        "page_id", "url", posexplode(extract_hrefs("html")).alias("position", "href")
    )
    return links.select(
        "page_id",
        expr("position + 1 AS link_no"),
        "href",
        when(expr("url RLIKE '^https?://'"), resolve_url("url", "href")).alias(
            "link_url"
        ),
    )


def parse_successful_pages(listing_pages: DataFrame) -> DataFrame:
    """Filter to successful page fetches and replace their HTML with ``txt_hrefs`` and ``xls_hrefs``."""
    successful_pages = listing_pages.filter("http_status = 200 AND html IS NOT NULL")
    return successful_pages.withColumn(
        "hrefs", extract_hrefs_under_heading("html", RELEASES_HEADING)
    ).selectExpr(
        *PAGE_KEY,
        "fetch_id",
        "fetched_at",
        "url",
        *(
            f"filter(hrefs, href -> endswith(lower(href), '.{kind}')) AS {kind}_hrefs"
            for kind in FILE_KINDS
        ),
    )


def get_latest_pages(listing_pages: DataFrame) -> DataFrame:
    """Return the latest successfully fetched page for each series and month."""
    return get_latest_per_key(
        parse_successful_pages(listing_pages), PAGE_KEY, "fetched_at", "fetch_id"
    )


def extract_report_links(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per link, numbered within its file kind and resolved to an absolute URL."""
    link_arrays_sql = ", ".join(
        f"transform({kind}_hrefs, (href, i) -> struct('{kind}' AS kind, i + 1 AS link_no, href))"
        for kind in FILE_KINDS
    )
    links = pages.selectExpr(
        *PAGE_KEY, "fetch_id", "fetched_at", "url", f"inline(concat({link_arrays_sql}))"
    )
    return links.withColumn("link_url", resolve_url("url", "href"))


def check_link_months(links: DataFrame) -> DataFrame:
    """For each link and crop, classify the file name format and check that the name matches the report month."""
    classified = _explode_crops(links).withColumn(
        "name_form", expr(_build_name_form_sql("href", "crop"))
    )
    return classified.select(
        *MONTH_KEY,
        "kind",
        "link_no",
        expr(_build_file_name_sql("href")).alias("file_name"),
        "name_form",
        _matches_report_month("href", "name_form").alias("belongs"),
    )


def choose_text_links(pages: DataFrame) -> DataFrame:
    """Select the text link for each page and crop, adding ``txt_reason``, ``txt_link_no`` and ``txt_href``."""
    ranked = _rank_by_name(_explode_crops(pages), "txt", "crop")
    with_overrides = ranked.withColumn(
        "exception", _lookup_text_link_override()
    ).withColumns(
        {
            "txt_reason": expr("""
                CASE WHEN exception IS NULL THEN txt_reason
                     WHEN exception.link_no IS NULL THEN 'suppressed'
                     WHEN exception.link_no <= size(txt_hrefs) THEN 'override'
                     ELSE 'override_missing'
                END
            """),
            "txt_link_no": expr("""
                CASE WHEN exception IS NULL THEN txt_link_no
                     WHEN exception.link_no <= size(txt_hrefs) THEN exception.link_no
                END
            """),
        }
    )
    return _with_selected_link(with_overrides, "txt")


def choose_workbook_links(pages: DataFrame) -> DataFrame:
    """Select one workbook link per page for all crops, adding ``xls_reason``, ``xls_link_no`` and ``xls_href``."""
    return _with_selected_link(_rank_by_name(pages, "xls", crop=None), "xls")


def choose_sources(pages: DataFrame) -> DataFrame:
    """For each page and crop, use the selected link that matches the report month, preferring text over workbook.

    A generic file name matches any month, so it is flagged as ``unverified``.
    """
    candidates = choose_text_links(choose_workbook_links(pages))
    matching_links = (
        when(
            _matches_report_month(f"{kind}_href", f"{kind}_form"),
            expr(
                f"struct('{kind}' AS kind, {kind}_href AS href, {kind}_form = 'latest' AS unverified)"
            ),
        )
        for kind in FILE_KINDS
    )
    selected = candidates.select(
        *MONTH_KEY, "url", inline_outer(array(coalesce(*matching_links)))
    )
    return selected.select(
        *MONTH_KEY, "kind", resolve_url("url", "href").alias("link_url"), "unverified"
    )


def _explode_crops(df: DataFrame) -> DataFrame:
    return df.withColumn("crop", explode(lit(list(CROPS))))


def _build_file_name_sql(href: str, crop: str | None = None) -> str:
    """Build SQL for the lowercase file name with the ``crop`` suffix removed. Other crops' suffixes are kept."""
    file_name_sql = f"lower(substring_index({href}, '/', -1))"
    return (
        f"replace({file_name_sql}, '_' || {crop} || '.txt', '.txt')"
        if crop
        else file_name_sql
    )


def _build_name_form_sql(href: str, crop: str | None) -> str:
    return f"""
        CASE WHEN {_build_file_name_sql(href, crop)} RLIKE r'{_LONG_NAME_PATTERN}' THEN 'long'
             WHEN {_build_file_name_sql(href)} RLIKE r'{_SHORT_NAME_PATTERN}' THEN 'short'
             WHEN {_build_file_name_sql(href)} RLIKE r'{_GENERIC_NAME_PATTERN}' THEN 'latest'
             ELSE 'other'
        END
    """


def _matches_report_month(href: str, name_form: str) -> Column:
    file_name_sql = _build_file_name_sql(href, "crop")
    return expr(f"""
        CASE {name_form}
            WHEN 'long' THEN regexp_replace({file_name_sql}, r'{_LONG_NAME_PATTERN}', '$2-$1-01') = string(report_month)
            WHEN 'short' THEN regexp_replace({file_name_sql}, r'{_SHORT_NAME_PATTERN}', '20$2-$1-01') = string(report_month)
            WHEN 'latest' THEN true
            ELSE contains({file_name_sql}, string(year(report_month)))
        END
    """)


def _rank_by_name(pages: DataFrame, kind: str, crop: str | None) -> DataFrame:
    """Select a link of the given kind by priority: first long name, then first short name, then first link."""
    forms_col = f"{kind}_forms"
    reason_col = f"{kind}_reason"
    best_form = expr(f"""
        CASE WHEN array_contains({forms_col}, 'long') THEN 'long'
             WHEN array_contains({forms_col}, 'short') THEN 'short'
             WHEN size({forms_col}) > 0 THEN 'first'
             ELSE 'no_links'
        END
    """)
    link_no = expr(
        f"IF({reason_col} = 'first', 1, nullif(int(array_position({forms_col}, {reason_col})), 0))"
    )
    return (
        pages.withColumn(
            forms_col,
            expr(
                f"transform({kind}_hrefs, href -> {_build_name_form_sql('href', crop)})"
            ),
        )
        .withColumn(reason_col, best_form)
        .withColumn(f"{kind}_link_no", link_no)
    )


def _with_selected_link(ranked: DataFrame, kind: str) -> DataFrame:
    link_no_col = f"{kind}_link_no"
    href = try_element_at(f"{kind}_hrefs", link_no_col)
    form = try_element_at(f"{kind}_forms", link_no_col)
    return ranked.withColumns({f"{kind}_href": href, f"{kind}_form": form})


def _lookup_text_link_override() -> Column:
    """Return the override for the row's month and crop as a struct with ``link_no``, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN report_month = DATE '{month}' AND crop IN ({', '.join(map(repr, crops))})"
        f" THEN struct(int({link_no or 'NULL'}) AS link_no)"
        for month, crops, link_no in TEXT_LINK_OVERRIDES
    )
    return expr(f"CASE {when_clauses} END")
