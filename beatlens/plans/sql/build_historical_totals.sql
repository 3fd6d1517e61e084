SELECT make_date(try_cast(financial_year[:4] AS INT), 4, 1) AS year_start, force_name,
    reason_for_search_arrest,
    sum(if(regexp_full_match(searches, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *'),
        trunc(try_cast(searches AS DOUBLE)), 0))::BIGINT AS searches
FROM historical_searches
WHERE force_name IN ('Metro Police', 'Transport Police', 'City, Old')
    AND regexp_matches(financial_year, '^[0-9]{4}') AND financial_year >= '2009'
GROUP BY 1, 2, 3
