"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (any table, any column
names) and one query function `(spark, tables_dir) -> DataFrame` that applies
it to the whole `documents` or `embeddings` table.
"""
