-- Each request's months and number of crops, or the first problem that it has.
WITH typed AS (
    SELECT request_id, crops, requested_at,
           list_transform([start_year, start_month, end_year, end_month], lambda given:
               CASE WHEN given IS NOT NULL THEN coalesce(try_cast(
                   regexp_extract(given, '^[\s\v\x85\pZ]*([+-]?[0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER), -1)
               END) AS given
    FROM harvest_requests
), filled AS (
    SELECT *, coalesce(given[1], 1995) AS from_year, coalesce(given[2], 1) AS from_month,
           coalesce(given[3], year(make_timestamp(epoch_us(requested_at)))) AS to_year,
           coalesce(given[4], 12) AS to_month
    FROM typed
), judged AS (
    SELECT *,
           CASE WHEN coalesce(len(crops), 0) = 0
                  OR len(list_filter(crops, lambda crop: crop IN ('corn', 'cotton', 'soybean'))) < len(crops)
                    THEN 'bad_crop'
                WHEN given[1] NOT BETWEEN 1995 AND 2026 OR given[3] NOT BETWEEN 1995 AND 2026 THEN 'bad_year'
                WHEN from_month NOT BETWEEN 1 AND 12 OR to_month NOT BETWEEN 1 AND 12 THEN 'bad_month'
                WHEN [to_year, to_month] < [from_year, from_month] THEN 'end_before_start'
           END AS problem
    FROM filled
)
SELECT request_id, problem,
       CASE WHEN problem IS NULL THEN make_date(from_year, from_month, 1) END AS first_month,
       CASE WHEN problem IS NULL THEN make_date(to_year, to_month, 1) END AS last_month,
       CASE WHEN problem IS NULL THEN list_unique(crops)::INTEGER END AS crop_count
FROM judged
