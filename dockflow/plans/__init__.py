"""Jobs: compositions of operators, each runnable as ``job(spark, data_dir)``."""
