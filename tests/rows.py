"""Input row builders for the tests. All URLs, text and figures are synthetic."""

from itertools import count

from cropledger.domain import VALUE_COLUMNS
from tests.support import utc_timestamp, month

SITE_URL = "https://crops.example/publication/bulletin"
FILES_URL = "https://crops.example/files"
COTTON_TITLE = "U.S. Cotton Supply and Use 1/"
COTTON_END_MARKER = "World Wheat Supply and Use 1/"

_ids = count(1_000_000)


def make_request(start: str = "2020-01", end: str = "2020-01", **columns) -> dict:
    (start_year, start_month), (end_year, end_month) = start.split("-"), end.split("-")
    period = {
        "start_year": start_year,
        "start_month": start_month,
        "end_year": end_year,
        "end_month": end_month,
    }
    defaults = {
        "request_id": next(_ids),
        "series_id": 1,
        "base_url": SITE_URL,
        "crops": ["cotton"],
        "requested_at": utc_timestamp(),
    }
    return defaults | period | columns


def make_page(report_month: str, *file_names: str, **columns) -> dict:
    anchors = "".join(f'<a href="/files/{name}">report</a>' for name in file_names)
    return {
        "fetch_id": next(_ids),
        "series_id": 1,
        "report_month": month(report_month),
        "url": f"{SITE_URL}?date={report_month}",
        "fetched_at": utc_timestamp(),
        "http_status": 200,
        "html": f'<h2>Latest release</h2><a href="/decoy/latest.txt">x</a><h2>Releases</h2><p>{anchors}</p>',
    } | columns


def make_download(file_name: str, body: str | None = None, **columns) -> dict:
    return {
        "file_id": next(_ids),
        "series_id": 1,
        "report_month": month("2020-01"),
        "url": f"{FILES_URL}/{file_name}",
        "kind": file_name[-3:],
        "fetched_at": utc_timestamp(),
        "http_status": 200,
        "body": body,
    } | columns


def make_cotton_table(
    planted: str = "10 11 12 13",
    harvested: str = "8 9 10 11",
    per_acre: str = "700 710 720 730",
) -> str:
    return f"{COTTON_TITLE}\n  Million acres\nPlanted : {planted}\nHarvested : {harvested}\n  acre : {per_acre}\n"


def make_cotton_grid(planted: float = 10) -> list[list]:
    return [
        ["header"],
        [COTTON_TITLE],
        ["Planted", planted, 11, 12, 13],
        ["Harvested", 8, 9, 10, 11],
        ["Yield per Harvested Acre", 700, 710, 720, 730],
    ]


def make_sheet_cells(grid: list[list], sheet_pos: int = 1, **key_columns) -> list[dict]:
    return [
        {"series_id": 1, "sheet_pos": sheet_pos, "sheet_name": f"Page {sheet_pos}"}
        | {"row_no": row_no, "col_no": col_no, "cell_text": str(text)}
        | key_columns
        for row_no, row in enumerate(grid, start=1)
        for col_no, text in enumerate(row)
        if text is not None
    ]


def save(file_name: str, body: str | None = None, **columns) -> dict:
    row = {
        "save_id": next(_ids),
        "series_id": 1,
        "file_path": f"data/raw/{file_name}",
        "saved_at": utc_timestamp(),
        "body": body,
    }
    return row | columns


def make_entry(
    report_month: str,
    planted=(1, 2, 3, 4),
    harvested=(1, 2, 3, 4),
    yields=(1, 2, 3, 4),
    **columns,
) -> dict:
    measures = {
        "planted_values": planted,
        "harvested_values": harvested,
        "yield_values": yields,
    }
    defaults = {
        "entry_id": next(_ids),
        "series_id": 1,
        "crop": "cotton",
        "entered_at": utc_timestamp(),
    }
    return defaults | {"report_month": month(report_month)} | measures | columns


def load(report_month: str, value: float | None = 1.0, **columns) -> dict:
    defaults = {
        "row_id": next(_ids),
        "series_id": 1,
        "crop": "cotton",
        "origin": "txt",
        "loaded_at": utc_timestamp(),
    }
    return (
        defaults
        | {"report_month": month(report_month)}
        | dict.fromkeys(VALUE_COLUMNS, value)
        | columns
    )


def make_may_report(
    year: int,
    planted: float | None,
    harvested: float | None,
    per_acre: float | None,
    **columns,
) -> dict:
    areas = {
        "year_minus_1_planted_area": planted,
        "year_minus_1_harvested_area": harvested,
    }
    return load(f"{year}-05", None, **areas, year_minus_1_yield=per_acre, **columns)


def make_figure(season: str, statistic: str, amount: float | None, **columns) -> dict:
    defaults = {
        "figure_id": next(_ids),
        "series_id": 1,
        "crop": "cotton",
        "preliminary": False,
    }
    published = {
        "season": season,
        "statistic": statistic,
        "amount": amount,
        "published_on": month("2025-02"),
    }
    return defaults | published | columns
