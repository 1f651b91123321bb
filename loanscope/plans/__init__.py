"""Named queries and whole jobs over a folder of stored tables.

Every query is a function of (spark, tables_folder) returning a DataFrame;
``run_*`` functions are the jobs that also write their outputs."""
