"""End-to-end analyses.  Each module holds DataFrame functions, a job entry
taking (spark, root) and, where the result can be stated in SQL, the DuckDB
SQL used to test it."""
