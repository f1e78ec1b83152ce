-- uses: stacked_changes
FROM stacked_changes
