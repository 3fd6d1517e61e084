-- uses: calendar
SELECT * FROM placed_searches WHERE month_start >= (SELECT year_start FROM calendar)
