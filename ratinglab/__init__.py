"""ratinglab: rating-prediction analytics on Spark DataFrames.

The library cleans a rating history and a movie catalogue, derives time and
genre features, makes reproducible stratified hold-out splits, fits an additive
model of shrunk movie, user, user-genre and age-bucket effects, tunes the
shrinkage penalties, scores held-out ratings, and ingests a raw rating feed and
catalogue changes in batch or as a stream.

Every operator is a function from DataFrames to a DataFrame; nothing is pulled
to the driver except a handful of scalars (the mean, chosen penalties).
"""

__version__ = "0.1.0"
