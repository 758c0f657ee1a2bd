from pyspark.sql import functions as F

from sluice.operators import checks
from tests.fixtures import frame, keys, tuples


def test_rows_matching_keeps_the_condition_as_written(spark):
    out = checks.rows_matching(frame(spark, "film"), "release_year > 1900 and release_year <= 2024", ["film_id"])
    assert keys(out, "film_id") == [1, 3]


def test_check_range_reports_both_bounds_and_nulls(spark):
    assert keys(checks.check_range(frame(spark, "film"), "release_year", 1900, 2024), "film_id") == [2, 4, 5]


def test_check_condition_allow_null_only_reports_false(spark):
    out = checks.check_condition(frame(spark, "film"), "release_year > 1900 and release_year <= 2024",
                                 allow_null=True)
    assert keys(out, "film_id") == [2, 4]


def test_check_any_present_needs_every_column_null(spark):
    assert keys(checks.check_any_present(frame(spark, "actor"), ["first_name", "last_name"]), "actor_id") == [2]


def test_empty_string_is_present(spark):
    df = frame(spark, "actor", [(1, "", None), (2, "  ", None), (3, None, None)])
    assert keys(checks.check_any_present(df, ["first_name", "last_name"]), "actor_id") == [3]


def test_check_not_null(spark):
    assert keys(checks.check_not_null(frame(spark, "film_category"), "category_id"), "film_id") == [2]


def test_foreign_key_sql_rule_does_not_report_null_child(spark):
    out = checks.check_foreign_key(frame(spark, "film"), frame(spark, "language"), "language_id")
    assert keys(out, "film_id") == [3]


def test_foreign_key_against_empty_parent_reports_every_row(spark):
    out = checks.check_foreign_key(frame(spark, "film"), frame(spark, "language", []), "language_id")
    assert keys(out, "film_id") == [1, 2, 3, 4, 5]


def test_foreign_key_null_parent_hides_everything(spark):
    parent = frame(spark, "language", [(1,), (None,)])
    assert checks.check_foreign_key(frame(spark, "film"), parent, "language_id").count() == 0


def test_foreign_key_ignoring_nulls(spark):
    out = checks.check_foreign_key(frame(spark, "film_actor"), frame(spark, "actor"), "actor_id", nulls="ignore")
    assert tuples(out) == [(7, 3)]


def test_unreferenced_sql_rule_and_ignore(spark):
    actor, cast = frame(spark, "actor"), frame(spark, "film_actor")
    assert checks.check_unreferenced(actor, cast, "actor_id").count() == 0
    assert keys(checks.check_unreferenced(actor, cast, "actor_id", nulls="ignore"), "actor_id") == [2, 3, 3]


def test_missing_children_reports_null_keys(spark):
    film = frame(spark, "film")
    assert keys(checks.check_missing_children(film, frame(spark, "film_category"), "film_id"), "film_id") == [4, 5]
    missing_language = checks.check_missing_children(film, frame(spark, "language"), "language_id")
    assert keys(missing_language, "film_id") == [3, 4]


def test_find_duplicates_groups_nulls(spark):
    assert tuples(checks.find_duplicates(frame(spark, "actor"), "actor_id")) == [(None, 2), (3, 2)]
    assert tuples(checks.find_duplicates(frame(spark, "film"), "title")) == [("Alpha", 2)]


def test_find_duplicates_composite(spark):
    assert tuples(checks.find_duplicates(frame(spark, "film_actor"), ["actor_id", "film_id"])) == [(0, 1, 2)]


def test_consistency_and_unique_ignore_nulls(spark):
    assert tuples(checks.check_consistency(frame(spark, "category"), "category_id")) == [(2, 2)]
    assert tuples(checks.check_unique(frame(spark, "actor"), "actor_id")) == [(3, 2)]


def test_repeated_rows_need_every_column_equal(spark):
    df = frame(spark, "actor", [(1, "A", None), (1, "A", None), (1, "B", None), (None, None, None),
                                (None, None, None)])
    assert tuples(checks.repeated_rows(df)) == [(None, None, None, 2), (1, "A", None, 2)]


def test_duplicates_ignoring_case_and_trailing_spaces(spark):
    df = frame(spark, "film", [(1, "ABC", None, None), (2, "abc ", None, None), (3, " abc", None, None),
                               (4, None, None, None), (5, None, None, None), (6, "Ünïcode", None, None),
                               (7, "ÜNÏCODE  ", None, None)])
    out = checks.duplicates_ignoring_case(df, "title", "title_key")
    assert tuples(out) == [("abc", 2, 2), ("ünïcode", 2, 2)]
    # Upper-casing or right-padding a title changes nothing.
    padded = df.withColumn("title", F.concat(F.upper("title"), F.lit("   ")))
    assert tuples(checks.duplicates_ignoring_case(padded, "title", "title_key")) == tuples(out)


def test_max_length_counts_code_points_and_ignores_null(spark):
    df = frame(spark, "film", [(1, "é" * 5, None, None), (2, "abcdef", None, None), (3, None, None, None)])
    assert tuples(checks.check_max_length(df, "title", 5, keep=["film_id"])) == [(2, 6)]


def test_counts(spark):
    actor = frame(spark, "actor")
    assert checks.row_count(actor).first()[0] == 7
    assert tuple(checks.check_row_count(actor, 7).first()) == (7, 7, True)
    assert checks.is_not_empty(actor).first()["passed"] is True
    assert checks.is_not_empty(actor.limit(0)).first()["passed"] is False


def test_null_counts_cover_every_column(spark):
    out = {(r.column_name): (r.row_count, r.null_count) for r in checks.null_counts(frame(spark, "actor"), "actor").collect()}
    assert out == {"actor_id": (7, 2), "first_name": (7, 1), "last_name": (7, 2)}


def test_reference_counts(spark):
    row = checks.reference_counts(frame(spark, "film_actor"), frame(spark, "actor"), "actor_id", "actor_id").first()
    assert (row.child_rows, row.null_rows, row.orphan_rows) == (5, 1, 1)


def test_approx_distinct_keys_is_close(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).alias("k"))
    row = checks.approx_distinct_keys(df, "k", "t").first()
    assert row.row_count == 200_000
    assert abs(row.distinct_estimate - 50_000) / 50_000 < 0.05


def test_counts_equal_the_rows_they_count(spark):
    film, language, cast, actor = (frame(spark, "film"), frame(spark, "language"), frame(spark, "film_actor"),
                                   frame(spark, "actor"))
    cases = [(film, language, "language_id", "sql"), (film, language.limit(0), "language_id", "sql"),
             (film, frame(spark, "language", [(1,), (None,)]), "language_id", "sql"),
             (cast, actor, "actor_id", "ignore"), (actor, cast, "actor_id", "sql"),
             (actor, cast, "actor_id", "ignore")]
    for child, parent, column, nulls in cases:
        expected = checks.not_in(child, parent, column, nulls=nulls).count()
        assert checks.not_in_count(child, parent, column, nulls=nulls).first().observed == expected
    for parent, child, column in [(film, frame(spark, "film_category"), "film_id"), (film, language, "language_id")]:
        expected = checks.check_missing_children(parent, child, column).count()
        assert checks.missing_children_count(parent, child, column).first().observed == expected


def test_duplicates_under_a_collation(spark):
    df = frame(spark, "film", [(1, "abc", None, None), (2, "ABC ", None, None), (3, " abc", None, None),
                               (4, "x", None, None)])
    out = checks.find_duplicates(df, "title", collation="UTF8_LCASE_RTRIM").collect()
    assert [r.n for r in out] == [2] and out[0].title.lower().rstrip() == "abc"


def test_a_key_with_a_third_of_all_rows_is_counted_whole(spark):
    hot = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    parents = spark.range(0, 30_000, 2).select(F.col("id").alias("k"))
    dups = {r.k: r.n for r in checks.find_duplicates(hot, "k").collect()}
    assert dups == {7: 10_001}
    orphans = checks.not_in(hot, parents, "k", nulls="ignore")
    keys = [7 if i % 3 == 0 else i for i in range(30_000)]
    assert orphans.count() == sum(1 for k in keys if k % 2 == 1)
    assert checks.not_in_count(hot, parents, "k", nulls="ignore").first().observed == orphans.count()


def test_report_condition_allowing_null(spark):
    from sluice.operators.suite import run_checks
    from sluice.spec import Check
    film = frame(spark, "film")
    cond = "release_year > 1900 and release_year <= 2024"
    report = {r.check_name: r.observed for r in run_checks({"film": film}, [
        Check("film", "strict", "condition", condition=cond),
        Check("film", "lenient", "condition", condition=cond, allow_null=True)]).collect()}
    assert report == {"strict": 3, "lenient": 2}


def test_untrimmed_counts_only_spaces_at_the_ends(spark):
    df = frame(spark, "actor", [(1, " Ada", "Stone"), (2, "Bo", "Reed  "), (3, "Cy Di", None), (4, "", "x")])
    out = {r.column_name: (r.row_count, r.untrimmed_rows) for r in checks.untrimmed_counts(df, "actor").collect()}
    assert out == {"first_name": (4, 1), "last_name": (4, 1)}


def test_rows_of_a_hot_missing_key_are_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        child = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"), "id")
        orphans = checks.not_in(child, spark.range(100, 60_000).withColumnRenamed("id", "k"), "k")
        assert len(orphans.collect()) == 40_000 + 34
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
