-- uses: snapshots=merged_snapshots, silver
SELECT * EXCLUDE (merge_action), merge_action FROM silver
