"""Jobs: compositions of operators over the four input tables.

Every public job takes ``(spark, data_dir)``, where ``data_dir`` holds
``ratings``, ``movies``, ``rating_feed`` and ``movie_updates`` as Parquet, and
returns a DataFrame.  Jobs that the workflow defines as writing tables save
them under the session's shared checkpoint folder (see
:mod:`ratinglab.sources.storage`).
"""
