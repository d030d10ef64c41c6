-- uses: cdc_current_rows
FROM cdc_current_rows
