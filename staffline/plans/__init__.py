"""The jobs. Each ``*_job(spark, base_dir)`` reads the HR tables stored in
``base_dir`` and returns its result as a DataFrame; the functions they are
built from take DataFrames, so they also run on tables from anywhere else."""
