-- uses: outcome_shares
SELECT * EXCLUDE (region_name) FROM outcome_shares WHERE region_name = 'Citywide'
