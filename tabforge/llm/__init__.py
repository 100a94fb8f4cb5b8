"""Operators that turn raw text into training data: extraction, filters, deduplication,
source mixing and packing.

Documents are rows with an integer id, a text and any further columns. Every operator takes
a DataFrame and returns one; the functions of ``(spark, data_dir)`` at the end of each module
apply it to the tables of a folder. Intermediate tables are written below the folder named by
``spark.checkpoint.dir``, so a lost executor never takes results with it.
"""
