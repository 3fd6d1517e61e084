-- uses: clean_search_records
SELECT *, row_number() OVER () AS record_id, make_timestamp(epoch_us(searched_at))::DATE AS utc_day
FROM clean_search_records
