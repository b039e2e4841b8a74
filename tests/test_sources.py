"""CSV readers and writers: width checks, quoting and an exact round trip."""

import pytest

from sparkrec.sources.tables import load_catalog_csv, load_ratings_csv, write_csv


def test_rating_csv_widths(spark, tmp_path):
    four = tmp_path / "four.csv"
    four.write_text("user,item,rating,time\n1,10,4.0,100\n2,10,3.5,200\n")
    got = load_ratings_csv(spark, str(four)).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, 10, 4.0), (2, 10, 3.5)]
    three = tmp_path / "three.csv"
    three.write_text("user,item,rating\n7,3,5.0\n")
    assert [tuple(r) for r in load_ratings_csv(spark, str(three)).collect()] == [(7, 3, 5.0)]
    five = tmp_path / "five.csv"
    five.write_text("a,b,c,d,e\n1,2,3,4,5\n")
    with pytest.raises(ValueError):
        load_ratings_csv(spark, str(five))


def test_catalog_round_trip_keeps_quoted_titles(spark, tmp_path):
    # Made-up catalog rows: titles with commas, quotes, spaces and a repeated title.
    rows = [(1, 'Heat, The (1995)', "Action|Crime"),
            (2, 'Say "Hi" (2001)', "Comedy"),
            (3, "  Spaced  ", None),
            (4, "Heat, The (1995)", "Drama | War")]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    path = str(tmp_path / "catalog")
    write_csv(df, path)
    back = load_catalog_csv(spark, path).orderBy("movie_id").collect()
    assert [tuple(r) for r in back] == rows
