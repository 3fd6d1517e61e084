-- uses: calendar, regions
WITH weeks AS (
    SELECT unnest(generate_series(DATE '2018-04-01', last_day(last_month), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM calendar
), counts AS (
    SELECT region_name, week_start, count(record_id) AS searches
    FROM (SELECT * FROM regions, weeks)
    LEFT JOIN (SELECT *, utc_day - dayofweek(utc_day)::INT AS week_start FROM placed_searches)
        USING (region_name, week_start)
    GROUP BY ALL
)
SELECT *, median(searches) OVER (PARTITION BY week_start) AS median_searches,
    searches > median_searches AS above_median,
    EXISTS (
        SELECT 1 FROM event_calendar AS listed
        WHERE listed.region_name = counts.region_name
            AND event_date BETWEEN week_start AND week_start + 6
    ) AS event_week
FROM counts
