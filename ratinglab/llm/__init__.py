"""Text-corpus preparation for language-model training.

Every module holds one operator on DataFrames of documents (or embeddings);
``queries`` applies them to whole input tables.  Tasks are given bounded
pieces of work by Spark's own partitioning, and intermediate tables go to the
shared folder named by ``spark.checkpoint.dir``.
"""
