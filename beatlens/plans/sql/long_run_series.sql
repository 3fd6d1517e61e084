-- uses: months, build_historical_totals
WITH annual AS (
    SELECT year_start, sum(searches) / 12 AS twelfth
    FROM build_historical_totals
    WHERE year_start < DATE '2018-04-01'
    GROUP BY ALL
), spliced AS (
    SELECT month_start, if(month_start < DATE '2018-08-01', 'annual', 'monthly') AS basis,
        if(basis = 'annual', twelfth, coalesce(counted, 0)) AS searches
    FROM months
    LEFT JOIN annual ON year(year_start) = least(year(month_start - INTERVAL 3 MONTH), 2017)
    LEFT JOIN (SELECT month_start, count(*) AS counted FROM placed_searches GROUP BY ALL)
        USING (month_start)
    WHERE month_start >= (SELECT coalesce(min(year_start), DATE '2018-08-01') FROM annual)
)
SELECT *, (searches - first(searches) OVER w) / nullif(first(searches) OVER w, 0)
    AS change_from_start
FROM spliced
WINDOW w AS (ORDER BY month_start)
