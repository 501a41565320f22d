-- The legs of the Parquet source on the configured chains.
-- uses: all_legs
SELECT * FROM all_legs WHERE source = 'parquet' AND configured
