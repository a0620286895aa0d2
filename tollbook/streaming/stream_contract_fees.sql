-- Once all rows have arrived, the live fees equal those of a batch build.
-- uses: fee_tables_build
SELECT * FROM fee_tables_build
