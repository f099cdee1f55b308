from datetime import UTC, datetime

from cropledger.plans.download.requests import harvest_tasks, request_validation
from tests.rows import SITE_URL, make_request
from tests.support import utc_timestamp, append_rows, month, select_sorted

INVALID_REQUEST_CASES = [
    ({"crops": None}, "bad_crop"),
    ({"crops": []}, "bad_crop"),
    ({"crops": ["corn", None]}, "bad_crop"),
    ({"crops": ["Corn"], "start_year": "x"}, "bad_crop"),
    ({"start_year": ""}, "bad_year"),
    ({"start_year": "1994"}, "bad_year"),
    ({"end_year": "2027", "end_month": "13"}, "bad_year"),
    ({"start_year": "2020.0"}, "bad_year"),
    ({"start_year": "٢٠٢٠"}, "bad_year"),
    ({"start_year": "9" * 30}, "bad_year"),
    ({"start_month": "-1"}, "bad_month"),
    ({"end_month": "1 2"}, "bad_month"),
    ({"start_month": "2"}, "end_before_start"),
    ({"start_year": "\t+0000000000002020\u00a0", "start_month": "01\n"}, None),
]


def test_request_is_rejected_with_first_validation_error(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "harvest_requests",
        [
            make_request(request_id=n, **overrides)
            for n, (overrides, _) in enumerate(INVALID_REQUEST_CASES)
        ],
    )
    expected = [(n, problem) for n, (_, problem) in enumerate(INVALID_REQUEST_CASES)]
    assert (
        select_sorted(
            request_validation(spark, data_dir, out_dir), "request_id", "problem"
        )
        == expected
    )
    assert (
        select_sorted(
            spark.read.parquet(f"{out_dir}/refused_requests"), "request_id", "problem"
        )
        == expected[:-1]
    )


def test_default_date_range_ends_with_utc_year_of_request(spark, data_dir):
    null_date_fields = dict.fromkeys(
        ["start_year", "start_month", "end_year", "end_month"]
    )
    new_year = datetime(2027, 1, 1, 0, 30, tzinfo=UTC)
    append_rows(
        data_dir,
        "harvest_requests",
        [
            make_request(
                **null_date_fields, crops=["corn", "corn"], requested_at=new_year
            )
        ],
    )
    assert select_sorted(
        request_validation(spark, data_dir), "first_month", "last_month", "crop_count"
    ) == [(month("1995-01"), month("2027-12"), 1)]


def test_tasks_use_latest_request_and_known_missing_months_have_no_url(spark, data_dir):
    older_request = make_request(
        "2018-12", "2019-02", request_id=9, crops=["cotton", "cotton"]
    )
    newer_request = make_request(
        "2019-02",
        "2019-02",
        request_id=2,
        requested_at=utc_timestamp(1),
        base_url="https://moved.example/",
    )
    append_rows(
        data_dir,
        "harvest_requests",
        [older_request, newer_request, make_request("2019-03", "2019-01")],
    )
    assert select_sorted(
        harvest_tasks(spark, data_dir),
        "report_month",
        "request_id",
        "known_missing",
        "query_url",
    ) == [
        (month("2018-12"), 9, False, f"{SITE_URL}?date=2018-12"),
        (month("2019-01"), 9, True, None),
        (month("2019-02"), 2, False, "https://moved.example/?date=2019-02"),
    ]
