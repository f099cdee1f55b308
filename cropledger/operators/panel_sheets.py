"""Parse analyst-edited panels, which may contain reordered or extra columns, date cells, formulas and typos.

Workbooks and CSV files are first normalized to *text rows* with a common schema: the ``texts`` of the
``PANEL_COLUMNS``, plus their source ``row_no`` and ``col_nos``. :func:`parse_text_rows` converts those to
typed values, and the other functions work on its output. Errors are isolated: an invalid cell rejects only
that cell, an invalid month only that row, and a whole file is rejected only if it contains no panel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    expr,
    get,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    transform,
    trunc,
    when,
    xxhash64,
)

from cropledger.domain import CROPS, MONTH_KEY, PAIR_KEY, VALUE_COLUMNS
from cropledger.functions import nested_literal, evaluate_once
from cropledger.functions.delimited import (
    DELIMITERS,
    detect_delimiter,
    is_unclosed,
    split_fields,
    unquoted,
)
from cropledger.functions.numbers import DECIMAL_PATTERN
from cropledger.functions.spreadsheet import cell_address
from cropledger.functions.text import trim_whitespace
from cropledger.operators.joins import (
    broadcast_if_small,
    join_aggregate,
    prefilter_by_ids,
)
from cropledger.session import materialize
from cropledger.sources.lines import BLOCK_KEY, build_block_index
from cropledger.sources.workbooks import with_first_sheet

PANEL_COLUMNS = ("time", *VALUE_COLUMNS)

# YYYY-MM, optionally followed by day 01 and a midnight time.
_MONTH_PATTERN = (
    r"(?U)\A\s*+([0-9]{4}-[0-9]{2})(?:-01(?:[ T]00:00(?::00(?:\.0+)?)?Z?)?)?\s*+\z"
)
_NUMBER_PATTERN = rf"(?iU)\A\s*+({DECIMAL_PATTERN})\s*+\z"
_BLANK_PATTERN = r"(?U)\A\s*+\z"
_TIME_FIELD_PATTERN = rf'(?i)(?:\A|[{DELIMITERS}])"? *+time *+"?(?:[{DELIMITERS}]|\z)'
_ROW_LOCATION_COLUMNS = ["path", *MONTH_KEY, "row_no"]
# Maximum number of month keys to broadcast (a few megabytes).
_BROADCAST_MONTHS = 50_000


def extract_workbook_text_rows(files: DataFrame) -> DataFrame:
    """Extract text rows from the first sheet of each file's ``content``, given its ``series_id``, ``crop`` and ``path_crop``.

    The header is the first row with a ``time`` cell; names are trimmed and matched case-insensitively. It is emitted
    as a row whose ``header_counts`` hold the occurrences of each name. For duplicate names, the first column is read.
    """

    def normalize_header_names(row: Column) -> Column:
        return transform(row["texts"], lambda text: lower(trim_whitespace(text)))

    def keep_first_header_index(acc: Column, row_index: Column) -> Column:
        return coalesce(
            acc,
            when(
                array_contains(normalize_header_names(get("rows", row_index)), "time"),
                row_index,
            ),
        )

    def find_column_positions(name: Column) -> Column:
        return F.filter(
            get("rows", "header_at")["col_nos"],
            lambda _, index: get("names", index) == name,
        )

    file_columns = ["path", "path_crop", *PAIR_KEY]
    row_indices = expr("transform(rows, (_, position) -> position)")
    sheets = (
        with_first_sheet(files.select(*file_columns, "content"))
        .select(*file_columns, "sheet.*")
        .withColumn(
            "header_at",
            evaluate_once(
                aggregate(row_indices, lit(None).cast("int"), keep_first_header_index)
            ),
        )
        .withColumn(
            "names", evaluate_once(normalize_header_names(get("rows", "header_at")))
        )
        .withColumn(
            "found",
            evaluate_once(
                transform(
                    nested_literal(PANEL_COLUMNS, "array<string>"),
                    find_column_positions,
                )
            ),
        )
        .selectExpr(
            *file_columns,
            "nvl(problem, IF(size(flatten(found)) > size(found[0]), NULL, 'not_a_panel_workbook')) AS file_problem",
            "transform(found, columns -> get(columns, 0)) AS col_nos",
            "transform(found, columns -> size(columns)) AS counts",
            "IF(file_problem IS NULL, slice(rows, header_at + 1, size(rows)), NULL) AS rows",
        )
    )
    # Unrolled per column because Spark has no codegen for higher-order functions.
    index_exprs = (
        f"int(array_position(own.col_nos, get(col_nos, {n}))) - 1"
        for n in range(len(PANEL_COLUMNS))
    )
    return sheets.selectExpr(
        "* EXCEPT (rows)", "posexplode_outer(rows) AS (position, own)"
    ).select(
        *file_columns,
        col("file_problem").alias("problem"),
        "own.row_no",
        "col_nos",
        evaluate_once(
            array(*(get("own.texts", expr(index_expr)) for index_expr in index_exprs))
        ).alias("texts"),
        expr("IF(position = 0, counts, NULL) AS header_counts"),
    )


def extract_csv_text_rows(lines: DataFrame) -> DataFrame:
    """Extract text rows from :func:`read_lines` output, given each file's ``series_id``, ``crop`` and ``path_crop``.

    The header is detected and parsed as in a workbook, and the character next to ``time`` is the file's delimiter.
    ``series_id`` and ``crop`` columns take precedence over values from the path. A file without a header yields
    a single error row. Lines are joined to their header per block, so no single task processes all of a large file.
    """

    def find_column_positions(name: Column) -> Column:
        indices = expr("transform(names, (_, place) -> place)")
        return F.filter(indices, lambda index: get("names", index) == name)

    def get_field(col_no: Column) -> Column:
        return unquoted(get("fields", col_no))

    header_names = transform(
        split_fields("header.line", col("delimiter")),
        lambda name: lower(trim_whitespace(unquoted(name))),
    )
    layouts = (
        build_block_index(lines, col("line").rlike(_TIME_FIELD_PATTERN))
        .withColumn(
            "delimiter",
            detect_delimiter(regexp_extract("header.line", _TIME_FIELD_PATTERN, 0)),
        )
        .withColumn("names", evaluate_once(header_names))
        .withColumn(
            "found",
            evaluate_once(
                transform(
                    nested_literal(PANEL_COLUMNS, "array<string>"),
                    find_column_positions,
                )
            ),
        )
        .selectExpr(
            *BLOCK_KEY,
            "shift",
            "delimiter",
            "IF(size(flatten(found)) > size(found[0]), header.line_no, NULL) AS header_no",
            "size(names) AS width",
            "transform(found, columns -> get(columns, 0)) AS col_nos",
            "transform(found, columns -> size(columns)) AS counts",
            *(
                f"int(nullif(array_position(names, '{name}'), 0)) - 1 AS {name}_at"
                for name in PAIR_KEY
            ),
        )
    )
    rows = (
        lines.join(layouts, BLOCK_KEY)
        .withColumn("line_no", col("line_id") + col("shift"))
        .filter("IF(header_no IS NULL, line_no = 1, line_no >= header_no)")
        .withColumn("fields", evaluate_once(split_fields("line", col("delimiter"))))
    )
    # An unquoted delimiter, as in 1,012, shifts the values, and there is no way to tell where the shift starts.
    problem = (
        when(isnull("header_no"), "bad_header")
        .when(exists("fields", is_unclosed), "unclosed_quote")
        .when(size("fields") > col("width"), "too_many_fields")
    )
    pair_key_columns = (
        when(isnull(f"{name}_at"), col(name))
        .otherwise(trim_whitespace(get_field(col(f"{name}_at"))))
        .alias(name)
        for name in PAIR_KEY
    )
    text_rows = rows.select(
        "path",
        "path_crop",
        *pair_key_columns,
        problem.alias("problem"),
        col("line_no").try_cast("int").alias("row_no"),
        "col_nos",
        evaluate_once(transform("col_nos", get_field)).alias("texts"),
        expr("IF(line_no = header_no, counts, NULL) AS header_counts"),
    )
    # Drop the repeated headers found in concatenated exports.
    return text_rows.filter(
        "problem IS NOT NULL OR header_counts IS NOT NULL OR NOT lower(trim(texts[0])) <=> 'time'"
    )


def parse_text_rows(text_rows: DataFrame) -> DataFrame:
    """Parse each text row into a month and twelve values, setting ``problem`` if the whole row is invalid.

    Blank cells become null. Cells that are not finite decimal numbers also become null, with their raw text
    kept at the value's index in ``bad_texts``. Rows that are empty in all panel columns are dropped.
    """
    texts = [get("texts", index) for index in range(1, len(PANEL_COLUMNS))]
    numbers = (
        regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double") for text in texts
    )
    values = [
        expr(f"IF(abs(numbers[{n}]) < double('inf'), numbers[{n}], NULL)")
        for n in range(len(texts))
    ]
    invalid_texts = (
        when(value.isNull() & ~text.rlike(_BLANK_PATTERN), text)
        for value, text in zip(values, texts, strict=True)
    )
    # Crop-scoped runs select files by path, so a row's crop must match the crop in its path.
    valid_crop = when(
        col("crop").isin(*CROPS) & expr("crop = coalesce(path_crop, crop)"), col("crop")
    )
    keyed_rows = text_rows.filter(
        "problem IS NOT NULL OR trim(concat_ws('', texts)) <> ''"
    ).withColumns(
        {
            "series_id": col("series_id").try_cast("bigint"),
            "crop": valid_crop,
            "report_month": concat(
                regexp_extract(get("texts", 0), _MONTH_PATTERN, 1), lit("-01")
            ).try_cast("date"),
        }
    )
    problem = expr("""
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN header_counts IS NOT NULL THEN NULL
             WHEN series_id IS NULL OR crop IS NULL THEN 'bad_series_or_crop'
             WHEN report_month IS NULL THEN 'bad_month'
        END AS problem
    """)
    return keyed_rows.withColumn("numbers", array(*numbers)).select(
        "path",
        "series_id",
        coalesce("path_crop", "crop").alias("crop"),
        "report_month",
        "row_no",
        problem,
        *(value.alias(name) for value, name in zip(values, VALUE_COLUMNS, strict=True)),
        "col_nos",
        "header_counts",
        expr("IF(report_month IS NULL, get(texts, 0), NULL) AS bad_time"),
        array(*invalid_texts).alias("bad_texts"),
    )


def deduplicate_panel_months(rows: DataFrame) -> DataFrame:
    """Deduplicate by series, crop and month, adding the number of ``copies`` and the most severe cell ``problem``.

    Values that match across duplicates are kept. On a conflict, including blank versus number, only that value
    becomes null and its column is listed in ``conflicts``. A valid cell takes precedence over an invalid duplicate.
    ``rows`` should be materialized: a key-only scan finds the duplicate months, and only those are merged.
    """
    valid_rows = _filter_valid_rows(rows)
    duplicate_keys = materialize(_find_duplicate_keys(valid_rows))
    unmerged_rows = valid_rows.selectExpr(
        *MONTH_KEY,
        "1L AS copies",
        "CAST(array() AS array<string>) AS conflicts",
        "IF(concat_ws('', bad_texts) <> '', 'bad_number', NULL) AS problem",
        *VALUE_COLUMNS,
    )
    join_condition = [
        unmerged_rows[name].eqNullSafe(duplicate_keys[name]) for name in MONTH_KEY
    ]
    unique_rows = unmerged_rows.join(
        broadcast_if_small(duplicate_keys, _BROADCAST_MONTHS),
        join_condition,
        "left_anti",
    )
    return unique_rows.unionByName(
        _merge_duplicates(_prefilter_by_months(valid_rows, duplicate_keys)).filter(
            "copies > 1"
        )
    )


def _find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return the month keys that have more than one row.

    A panel's months are colocated in its file, so each task shuffles only one row of twelve counts per panel year.
    """
    monthly_counts = array(
        *(count_if(F.month("report_month") == month) for month in range(1, 13))
    )
    counts_by_year = rows.groupBy(
        *PAIR_KEY, trunc("report_month", "year").alias("january")
    ).agg(monthly_counts.alias("counts"))
    counts_by_month = counts_by_year.select(
        *PAIR_KEY, "january", posexplode("counts").alias("step", "copies")
    )
    return counts_by_month.filter("copies > 1").select(
        *PAIR_KEY, add_months("january", "step").alias("report_month")
    )


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    value_aggregates = (
        expr(
            f"struct(min({name}) AS low, max({name}) AS high, bool_or({_build_is_blank_sql(index)}) AS blank) AS {name}"
        )
        for index, name in enumerate(VALUE_COLUMNS)
    )
    conflict_conditions = {
        name: f"{name}.low < {name}.high OR {name}.low IS NOT NULL AND {name}.blank"
        for name in VALUE_COLUMNS
    }
    conflicts_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in conflict_conditions.items()
    )
    row_aggregates = expr("count(*) AS copies"), expr(
        "bool_or(concat_ws('', bad_texts) <> '') AS has_bad_cell"
    )
    return (
        rows.groupBy(MONTH_KEY)
        .agg(*row_aggregates, *value_aggregates)
        .selectExpr(
            *MONTH_KEY,
            "copies",
            f"array_compact(array({conflicts_sql})) AS conflicts",
            """
        CASE WHEN size(conflicts) > 0 THEN 'conflicting_values'
             WHEN has_bad_cell THEN 'bad_number'
             WHEN copies > 1 THEN 'repeated_month'
        END AS problem
        """,
            *(
                f"IF({condition}, NULL, {name}.low) AS {name}"
                for name, condition in conflict_conditions.items()
            ),
        )
    )


def panel_rejects(rows: DataFrame, deduplicated_months: DataFrame) -> DataFrame:
    """List each file, column, row and cell that was not accepted as is, with its location and ``reason``.

    ``deduplicated_months`` is the materialized output of :func:`deduplicate_panel_months` for the same rows.
    Every row of a duplicated month is listed.
    """

    def join_source_rows(selected_months: DataFrame) -> DataFrame:
        return join_aggregate(
            _prefilter_by_months(_filter_valid_rows(rows), selected_months),
            selected_months,
            MONTH_KEY,
        )

    row_rejects = rows.filter("problem IS NOT NULL").selectExpr(
        *_ROW_LOCATION_COLUMNS,
        "problem AS reason",
        "inline(array(IF(problem = 'bad_month', struct('time', col_nos[0], bad_time), NULL)))"
        " AS (column_name, col_no, cell_text)",
    )
    header_entries = arrays_zip(
        nested_literal(PANEL_COLUMNS, "array<string>"), "col_nos", "header_counts"
    )
    column_rejects = (
        rows.select(
            *_ROW_LOCATION_COLUMNS,
            inline(header_entries).alias("column_name", "col_no", "count"),
        )
        .filter("count <> 1")
        .selectExpr(
            "* EXCEPT (count)",
            "IF(count = 0, 'missing_column', 'repeated_column') AS reason",
        )
    )
    invalid_cells = _unpivot_cells(
        _filter_valid_rows(rows).filter("concat_ws('', bad_texts) <> ''")
    ).filter("cell_text IS NOT NULL")
    duplicate_months = deduplicated_months.filter("copies > 1").select(
        *MONTH_KEY, "conflicts"
    )
    candidate_cells = _unpivot_cells(
        join_source_rows(duplicate_months.filter("size(conflicts) > 0")), "conflicts"
    )
    conflicting_cells = candidate_cells.filter("array_contains(conflicts, column_name)")
    cell_location_columns = [*_ROW_LOCATION_COLUMNS, "column_name", "col_no"]
    rejects = row_rejects
    for additional_rejects in (
        column_rejects,
        invalid_cells.selectExpr(
            *cell_location_columns, "cell_text", "'bad_number' AS reason"
        ),
        join_source_rows(duplicate_months).selectExpr(
            *_ROW_LOCATION_COLUMNS, "'repeated_month' AS reason"
        ),
        conflicting_cells.selectExpr(
            *cell_location_columns,
            "string(value) AS cell_text",
            "'conflicting_values' AS reason",
        ),
    ):
        rejects = rejects.unionByName(additional_rejects, allowMissingColumns=True)
    return rejects.select(
        *_ROW_LOCATION_COLUMNS,
        cell_address("row_no", "col_no").alias("cell"),
        "column_name",
        "cell_text",
        "reason",
    )


def find_edited_cells(rows: DataFrame, stored_panel: DataFrame) -> DataFrame:
    """Return each value cell that is unparseable or differs from ``stored_panel``, with its ``path`` and ``cell``.

    Blank cells and months missing from the stored panel compare as null. Only edited rows are unpivoted.
    """
    values_sql = f"array({', '.join(VALUE_COLUMNS)})"
    joined_rows = _filter_valid_rows(rows).join(
        stored_panel.selectExpr(*MONTH_KEY, f"{values_sql} AS stored"),
        MONTH_KEY,
        "left",
    )
    edited_rows = joined_rows.filter(
        f"NOT {values_sql} <=> stored OR concat_ws('', bad_texts) <> ''"
    )
    edit_kind = expr("""
        CASE WHEN cell_text IS NOT NULL THEN 'unreadable'
             WHEN value <=> stored_value THEN NULL
             WHEN stored_value IS NULL THEN 'filled'
             WHEN value IS NULL THEN 'cleared'
             ELSE 'changed'
        END AS edit_kind
    """)
    cells = _unpivot_cells(edited_rows, "stored").withColumn(
        "stored_value", get("stored", "place")
    )
    edit_columns = (
        "column_name",
        "stored_value",
        col("value").alias("edited_value"),
        edit_kind,
    )
    source_columns = (
        "path",
        cell_address("row_no", "col_no").alias("cell"),
        "cell_text",
    )
    return cells.select(*MONTH_KEY, *edit_columns, *source_columns).filter(
        "edit_kind IS NOT NULL"
    )


def _filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("problem IS NULL AND report_month IS NOT NULL")


def _prefilter_by_months(rows: DataFrame, month_keys: DataFrame) -> DataFrame:
    """Prefilter rows by the materialized ``month_keys`` without a shuffle. Other months may also pass, each in full."""
    month_hash = xxhash64(*MONTH_KEY).alias("month_hash")
    return prefilter_by_ids(
        rows.select("*", month_hash), month_keys.select(month_hash), _BROADCAST_MONTHS
    ).drop("month_hash")


def _build_is_blank_sql(index: int) -> str:
    return f"{VALUE_COLUMNS[index]} IS NULL AND bad_texts[{index}] IS NULL AND col_nos[{index + 1}] IS NOT NULL"


def _unpivot_cells(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot to one row per value column present in the file, with its ``value``, or ``cell_text`` if invalid."""
    stack_args = ",".join(
        f"{n}, '{name}', col_nos[{n + 1}], {name}, bad_texts[{n}]"
        for n, name in enumerate(VALUE_COLUMNS)
    )
    stack_sql = f"stack({len(VALUE_COLUMNS)}, {stack_args}) AS (place, column_name, col_no, value, cell_text)"
    return rows.selectExpr(*_ROW_LOCATION_COLUMNS, *extra_columns, stack_sql).filter(
        "col_no IS NOT NULL"
    )
