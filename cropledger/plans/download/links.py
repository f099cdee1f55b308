"""Link extraction from listing pages, and the individual steps of source selection."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import MONTH_KEY
from cropledger.operators import links
from cropledger.sources.tables import read_table


def web_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from arbitrary web pages as absolute URLs, to discover report sources on other sites."""
    return links.extract_page_links(read_table(spark, data_dir, "pages"))


def release_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and workbook links under the Releases heading of each month's latest listing page."""
    report_links = links.extract_report_links(_read_latest_pages(spark, data_dir))
    return report_links.select(*links.PAGE_KEY, "kind", "link_no", "href", "link_url")


def link_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each release link and crop, classify the file name format and check it against the requested month.

    A ``long`` name contains the full date, and a ``short`` name the month and a year from 2000 onward.
    ``latest`` matches every month, and any ``other`` name matches if it contains the year.
    """
    return links.check_link_months(release_links(spark, data_dir))


def text_link_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a text link per month and crop by file name format, or by position in months known to be misleading."""
    selected_links = links.choose_text_links(_read_latest_pages(spark, data_dir))
    return selected_links.selectExpr(
        *MONTH_KEY, "txt_reason AS reason", "txt_link_no AS link_no", "txt_href AS href"
    )


def workbook_link_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's workbook link, preferring a full-date name, then a short name, then the first link."""
    selected_links = links.choose_workbook_links(_read_latest_pages(spark, data_dir))
    return selected_links.selectExpr(
        *links.PAGE_KEY,
        "xls_reason AS reason",
        "xls_link_no AS link_no",
        "xls_href AS href"
    )


def source_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source URL, if any, for each series, crop and month, preferring the text over the workbook.

    A link is used only if its file name matches the month. Generic names are marked ``unverified``.
    """
    return links.choose_sources(_read_latest_pages(spark, data_dir))


def _read_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.get_latest_pages(read_table(spark, data_dir, "listing_pages"))
