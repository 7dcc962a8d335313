"""The shop's analyses. Each takes typed DataFrames and returns a lazy DataFrame;
each ``*_job(spark, root)`` reads the staging tables under ``root`` and runs it with
its default parameters."""
