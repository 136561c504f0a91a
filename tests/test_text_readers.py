"""The ``::`` text readers give back what was written."""
from ratinglab.sources.text import read_movies_text, read_ratings_text


def test_roundtrip_text_files(spark, scratch_dir):
    # Made-up catalogue and rating lines in the ``::`` text format.
    movies = ["1::Alpha (1995)::Action|Comedy", "2::Beta 2 (1980)::Drama", "3::Gamma, The (2001)::Action|Drama|Sci-Fi",
              "4::Delta (1950)::Western", "5::Odd::Title::Drama"]
    ratings = ["1::1::5::946684800", "1::2::3::946684800", "2::3::2.5::1104537600", "bad line"]
    with open(scratch_dir + "/movies.dat", "w") as f:
        f.write("\n".join(movies) + "\n")
    with open(scratch_dir + "/ratings.dat", "w") as f:
        f.write("\n".join(ratings) + "\n")
    got_movies = sorted(tuple(r) for r in read_movies_text(spark, scratch_dir + "/movies.dat").collect())
    assert got_movies[4] == (5, "Odd", "Title::Drama")
    assert got_movies[2] == (3, "Gamma, The (2001)", "Action|Drama|Sci-Fi")
    got_ratings = sorted(tuple(r) for r in read_ratings_text(spark, scratch_dir + "/ratings.dat").collect())
    assert got_ratings == [(1, 1, 5.0, 946684800), (1, 2, 3.0, 946684800), (2, 3, 2.5, 1104537600)]
