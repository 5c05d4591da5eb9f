"""Parsers and validators on made-up dirty lines with hand-computed results."""

from __future__ import annotations

from marquee.functions import utc_year
from marquee.sources import catalog, ratings, survey


def test_catalog_lines(spark):
    # Made-up catalog lines covering the dirty cases of a raw delivery.
    lines = [
        (1, "movieId::title::genres"),
        (2, ""),
        (3, "# a comment"),
        (4, "  10::Heat (1995)::action|Crime|action\r"),
        (5, "11::A (x) (1995)::"),
        (6, "12::No Year::(no genres listed)"),
        (7, "13::Extra::Drama::more"),
        (8, "abc::Bad::Drama"),
        (9, "14"),
        (10, "15::Space (1999) ::Sci-Fi| |(No Genres Listed)|zebra"),
        (11, "10::Heat (1996)::Thriller"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    movies, rejected = catalog.parse_movie_lines(df)
    got = {r["line_no"]: (r["movie_id"], r["title"], r["genres"]) for r in movies.collect()}
    assert got == {
        4: (10, "Heat (1995)", "Action|Crime"),
        5: (11, "A (x) (1995)", "(no genres listed)"),
        6: (12, "No Year", "(no genres listed)"),
        # A surplus '::' stays inside the third field, which is not a known genre name.
        7: (13, "Extra", "Drama::more"),
        9: (14, "", "(no genres listed)"),
        10: (15, "Space (1999)", "Sci-Fi|zebra"),
        11: (10, "Heat (1996)", "Thriller"),
    }
    assert sorted(r["line_no"] for r in rejected.collect()) == [1, 8]
    cat = {r["movie_id"]: r for r in catalog.current_catalog(movies).collect()}
    assert (cat[10]["base_title"], cat[10]["release_year"], cat[10]["genres"]) == ("Heat ", 1996, "Thriller")
    assert (cat[11]["base_title"], cat[11]["release_year"]) == ("A (x) ", 1995)
    assert (cat[12]["base_title"], cat[12]["release_year"]) == (None, None)
    assert (cat[15]["base_title"], cat[15]["release_year"]) == ("Space ", 1999)


def test_rating_lines(spark):
    # Made-up delivery lines covering the malformed cases.
    lines = [
        (1, "1::10::4::1300000000"),
        (2, " 1 :: 11 :: 4.0 :: 1300000001 \r"),
        (3, "1\t10\t4\t1300000000"),
        (4, "1::12::3,5::1300000000"),
        (5, "1::13::NA::1300000000"),
        (6, "1::14::4.5::1300000000000"),
        (7, "x::15::4::1300000000"),
        (8, "1::16::4::1300000000::extra"),
        (9, ""),
        (10, "1::17::.5::0"),
        (11, "1::18::4.25::1300000000"),
        (12, "1::10::4::1300000000"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    accepted, rejected = ratings.parse_rating_lines(df)
    got = {r["line_no"]: (r["user_id"], r["movie_id"], r["rating"], r["rated_ts"]) for r in accepted.collect()}
    assert got == {
        1: (1, 10, 4.0, 1300000000),
        2: (1, 11, 4.0, 1300000001),
        10: (1, 17, 0.5, 0),
        12: (1, 10, 4.0, 1300000000),
    }
    assert sorted(r["line_no"] for r in rejected.collect()) == [3, 4, 5, 6, 7, 8, 11]


def test_clean_and_merge(spark):
    raw = spark.createDataFrame(
        [(1, 1, 4.0, 100), (1, 1, 4.0, 100), (1, 1, 3.0, 200), (1, 1, 5.0, 200), (1, 2, float("nan"), 1),
         (1, 3, None, 1), (1, 4, 3.25, 1), (1, 5, 2.0, None), (2, 9, 1.0, 50)],
        "user_id long, movie_id long, rating double, rated_ts long",
    )
    clean, rejected = ratings.clean_movie_ratings(raw)
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 1, 5.0, 200), (2, 9, 1.0, 50)]
    assert rejected.count() == 4
    delivery = spark.createDataFrame(
        [(1, 1, 1, 2.0, 300), (2, 2, 9, 4.0, 10), (3, 3, 3, 3.0, 5)],
        "line_no long, user_id long, movie_id long, rating double, rated_ts long",
    )
    merged = ratings.merge_rating_delivery(clean, delivery)
    want = [(1, 1, 2.0, 300), (2, 9, 1.0, 50), (3, 3, 3.0, 5)]
    assert sorted(tuple(r) for r in merged.collect()) == want
    again = ratings.merge_rating_delivery(merged, delivery)
    assert sorted(tuple(r) for r in again.collect()) == want


def test_utc_year_boundaries(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(946684799,), (946684800,), (-1,)], "t long")
        assert [r[0] for r in df.select(utc_year(df.t)).collect()] == [1999, 2000, 1969]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_height_survey(spark):
    # Made-up survey answers with the spelling and unit problems of the raw form.
    raw = spark.createDataFrame(
        [(1, " male ", 70.0), (2, "M", 65.0), (3, "FEMALE", 62.0), (4, "f", 48.0), (5, None, 60.0),
         (6, "Male", 175.0), (7, "Female", float("nan")), (8, "Female", None), (9, "x", 60.0),
         (10, "Female", 90.0), (11, "Male", 0.0)],
        "subject_id long, sex string, height double",
    )
    kept, rejected = survey.load_height_survey(raw)
    got = {r["subject_id"]: (r["label"], r["height"]) for r in kept.collect()}
    assert got == {1: ("Male", 70.0), 2: ("Male", 65.0), 3: ("Female", 62.0), 4: ("Female", 48.0),
                   10: ("Female", 90.0)}
    assert sorted(r["subject_id"] for r in rejected.collect()) == [5, 6, 7, 8, 9, 11]


def test_quarantine_summary_leaves_out_absent_tables(spark, small, scratch):
    import os

    import pyarrow.parquet as pq

    from marquee.plans import explore_jobs

    folder = os.path.join(scratch, "catalog-only")
    os.makedirs(folder)
    pq.write_table(pq.read_table(os.path.join(small, "movie_lines.parquet")),
                   os.path.join(folder, "movie_lines.parquet"))
    out = explore_jobs.quarantine_summary(spark, folder)
    assert out.columns == ["source_table", "reason", "n"]
    assert {r["source_table"] for r in out.collect()} <= {"movie_lines"}
