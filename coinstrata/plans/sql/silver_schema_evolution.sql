-- uses: bronze=bronze_append_once, silver
SELECT * EXCLUDE (fully_diluted_valuation), fully_diluted_valuation FROM silver
