"""Content audits of saved sections and worksheets that do not depend on label rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    lower,
    make_date,
    nullifzero,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)

from cropledger.domain import MONTH_KEY, PAIR_KEY, REPORT_NAME
from cropledger.functions import evaluate_once
from cropledger.functions.numbers import is_value
from cropledger.functions.text import digest, normalize_table_text, tokens
from cropledger.operators.panel import build_pair_month_window
from cropledger.operators.saved_files import get_latest_saves, filter_saved_texts
from cropledger.operators.sections import HEADER_LINES
from cropledger.operators.text_measures import parse_vintages

MONTH_NAMES = "january february march april may june july august september october november december".split()

# A page header, such as "BULLETIN - 266 - 12   March 2010": issue, page, month and year.
_HEADER_PATTERN = r"(?iU)" + r"[^\S\r\n]+".join(
    [
        REPORT_NAME,
        "-",
        "([0-9]{1,6})",
        "-",
        "[0-9]{1,6}",
        f"({'|'.join(MONTH_NAMES)})",
        "((?:19|20)[0-9]{2})(?![0-9])",
    ]
)
_TOP_LINES_PATTERN = rf"\A(?:[^\r\n]*+(?:\r\n?+|\n)){{0,{HEADER_LINES}}}+[^\r\n]*+"


def find_duplicate_sections(saved_files: DataFrame) -> DataFrame:
    """Return current texts that exactly duplicate an earlier month's text for the same series and crop."""
    digests = filter_saved_texts(saved_files).withColumn(
        "text", when(col("body") != "", digest("body"))
    )
    digest_window = Window.partitionBy(*PAIR_KEY, "text")
    with_counts = (
        get_latest_saves(digests)
        .filter("text IS NOT NULL")
        .select(
            *MONTH_KEY,
            "save_id",
            F.min("report_month").over(digest_window).alias("first_month"),
            count("*").over(digest_window).alias("copies"),
        )
    )
    return with_counts.filter("report_month > first_month")


def check_headers(saved_files: DataFrame) -> DataFrame:
    """Check whether the month in each current text's page header matches its ``report_month``."""
    header = regexp_extract(
        regexp_extract("body", _TOP_LINES_PATTERN, 0), _HEADER_PATTERN, 0
    )
    issue, month_name, year = (
        regexp_extract("header", _HEADER_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(MONTH_NAMES), lower(month_name)).cast("int")
    headers = get_latest_saves(
        filter_saved_texts(saved_files).withColumn("header", header)
    ).select(
        *MONTH_KEY,
        issue.try_cast("int").alias("issue_no"),
        make_date(year.try_cast("int"), nullifzero(month), lit(1)).alias(
            "header_month"
        ),
    )
    status = expr("""
        CASE WHEN header_month IS NULL THEN 'no_header'
             WHEN header_month = report_month THEN 'ok'
             ELSE 'wrong_month'
        END
    """)
    return headers.withColumn("verdict", status)


def explode_section_lines(sections: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line, with its ``line_no`` and normalized tokens in ``words``."""
    return (
        sections.withColumn("plain_text", normalize_table_text("body"))
        .select("*", posexplode(split("plain_text", "\n")).alias("position", "line"))
        .select(
            "*",
            expr("position + 1 AS line_no"),
            evaluate_once(tokens("line")).alias("words"),
        )
    )


def extract_table_rows(sections: DataFrame) -> DataFrame:
    """Extract lines that consist of a label followed by exactly three or four values.

    ``first_mention`` is true if the label appears on no earlier line, meaning a rule would match this one.
    """
    is_value_from_end = {
        offset: is_value(expr(f"try_element_at(words, {-offset})"))
        for offset in range(1, 6)
    }
    value_count = when(
        is_value_from_end[1] & is_value_from_end[2] & is_value_from_end[3],
        when(~is_value_from_end[4], 3).when(~is_value_from_end[5], 4),
    )
    table_rows = (
        explode_section_lines(sections)
        .filter("size(words) > 3")
        .withColumn("value_count", evaluate_once(value_count))
        .filter("value_count IS NOT NULL")
        .selectExpr(
            "*",
            "array_join(slice(words, 1, size(words) - value_count), ' ') AS row_label",
            "slice(words, -value_count, value_count) AS value_tokens",
        )
    )
    vintage_cols = (
        value.alias(vintage)
        for vintage, value in parse_vintages("value_tokens").items()
    )
    is_first_occurrence = expr(r"""
        contains(line, row_label) AND size(split(substring_index(plain_text, row_label, 1), '\n')) = line_no
    """)
    return table_rows.select(
        *MONTH_KEY,
        "line_no",
        "row_label",
        *vintage_cols,
        is_first_occurrence.alias("first_mention"),
    )


def summarize_label_usage(table_rows: DataFrame) -> DataFrame:
    """Return the date range and the file, series and month counts per crop and row label."""
    label_occurrences = table_rows.select(*MONTH_KEY, "row_label").distinct()
    return label_occurrences.groupBy("crop", "row_label").agg(
        expr("min(report_month) AS first_month"),
        expr("max(report_month) AS last_month"),
        expr("count(*) AS files"),
        expr("count(DISTINCT series_id) AS series_count"),
        expr("count(DISTINCT report_month) AS month_count"),
    )


def find_layout_runs(grids: DataFrame) -> DataFrame:
    """Group each pair's consecutive workbooks into runs with the same grid width."""
    window = build_pair_month_window()
    widths = grids.withColumn("width", size("columns")).withColumn(
        "width_before", lag("width").over(window)
    )
    return (
        widths.withColumn("run", count_if(expr("width <> width_before")).over(window))
        .groupBy(*PAIR_KEY, "run")
        .agg(
            expr("min(report_month) AS first_month"),
            expr("max(report_month) AS last_month"),
            expr("max(width) AS width"),
            expr("min_by(width_before, report_month) AS previous_width"),
            expr("count(*) AS files"),
        )
        .drop("run")
    )
