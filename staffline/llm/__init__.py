"""Preparing text corpora for language-model training: language, quality and
toxicity scoring, near-duplicate detection, benchmark decontamination,
tokenising, packing, sharding, mixing, spelling variants, chat formatting and
repair, and nearest-neighbour search.

Every operator takes and returns DataFrames; the ``*_job(spark, base_dir)``
functions apply one operator to a folder of Parquet tables.
"""
