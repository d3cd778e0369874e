"""Survey and question loaders and dimension seeding, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.operators.loading import seed_table
from reelhouse.plans.surveys import AmbiguousQuestionType, UnknownQuestionType, load_questions, load_surveys
from reelhouse.sources.schemas import WRITTEN_SCHEMAS


def test_surveys_store_midnight_and_reject_missing(spark):
    batch = spark.createDataFrame(
        [(1, "2024-03-05", "Viewing habits"), (2, None, "No date"), (3, "12-01-2023", "Winter")],
        "seq long, survey_date string, survey_name string",
    )
    existing = spark.createDataFrame([(7, "Old", dt.datetime(2020, 1, 1))], WRITTEN_SCHEMAS["survey"])
    got = {r.seq: r for r in load_surveys(batch, existing).collect()}
    assert got[1].new_survey_id == 8 and got[1].survey_date == dt.datetime(2024, 3, 5)
    assert got[2].reject_reason == "null:survey_date" and got[2].new_survey_id is None
    assert got[3].new_survey_id == 9 and got[3].survey_date == dt.datetime(2023, 12, 1)


def _types(spark):
    return spark.createDataFrame(
        [(1, "Short Answer"), (2, "Long Answer"), (3, "Multiple Choice"), (4, "Check all that apply")],
        WRITTEN_SCHEMAS["question_type"],
    )


def test_questions_resolve_type_by_name(spark):
    batch = spark.createDataFrame(
        [(1, "How often?", "multiple choice "), (2, "Why?", "Long Answer")],
        "seq long, question_name string, type_name string",
    )
    empty = spark.createDataFrame([], WRITTEN_SCHEMAS["question"])
    got = sorted((r.seq, r.new_question_id, r.question_type_id) for r in load_questions(batch, _types(spark), empty).collect())
    assert got == [(1, 1, 3), (2, 2, 2)]


def test_ambiguous_question_type_fails_whole_batch(spark):
    batch = spark.createDataFrame([(1, "Rate it", "Slider")], "seq long, question_name string, type_name string")
    types = spark.createDataFrame([(1, "Slider"), (2, "slider ")], "question_type_id long, question_type_name string")
    with pytest.raises(AmbiguousQuestionType):
        load_questions(batch, types, spark.createDataFrame([], WRITTEN_SCHEMAS["question"]))


def test_unknown_question_type_fails_whole_batch(spark):
    batch = spark.createDataFrame(
        [(1, "How often?", "Multiple Choice"), (2, "Rate it", "Slider")],
        "seq long, question_name string, type_name string",
    )
    empty = spark.createDataFrame([], WRITTEN_SCHEMAS["question"])
    with pytest.raises(UnknownQuestionType):
        load_questions(batch, _types(spark), empty)


def test_seed_ids_continue_across_batches(spark, scratch_dir):
    schema = WRITTEN_SCHEMAS["question_type"]
    path = f"{scratch_dir}/seed/question_type"
    b1 = spark.createDataFrame([(1, "Short Answer"), (2, "Long Answer")], "seq long, question_type_name string")
    b2 = spark.createDataFrame([(1, "Multiple Choice")], "seq long, question_type_name string")
    out = seed_table([b1, b2], path, schema, "question_type_id", ["seq"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Short Answer"), (2, "Long Answer"), (3, "Multiple Choice")]
