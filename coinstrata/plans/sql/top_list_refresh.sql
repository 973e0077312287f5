-- uses: bronze=bronze_append_once, snapshots=listed_snapshots, facts_with_coins
SELECT * FROM facts_with_coins
