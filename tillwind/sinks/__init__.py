"""Writers: Parquet tables with atomic commits, database tables, sorted exports and views."""
