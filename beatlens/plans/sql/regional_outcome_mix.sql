-- uses: outcome_shares
SELECT * FROM outcome_shares WHERE region_name <> 'Citywide'
