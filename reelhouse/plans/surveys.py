"""Survey loaders: surveys by date and name, questions by the name of their type.

``load_surveys`` stores a survey date as midnight of that day and rejects rows
missing a date or name.  ``load_questions`` resolves each question's type by
name; like a multi-row INSERT whose subquery finds no type, one unknown type
fails the whole batch and nothing is written.  ``load_question_batches`` does the same for
many such batches at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators.loading import LoadSpec, Lookup, load, validate
from reelhouse.operators.resolve import KeyPart


def load_surveys(batch: DataFrame, surveys: DataFrame) -> DataFrame:
    """batch (seq, survey_date as DATE or text, survey_name) -> seq, new_survey_id,
    survey_date (TIMESTAMP at midnight), survey_name, reject_reason."""
    fitted = batch.withColumn(
        "survey_date",
        F.coalesce(
            F.col("survey_date").try_cast("date"), F.try_to_timestamp(F.col("survey_date").cast("string"), F.lit("MM-dd-yyyy")).cast("date")
        ).cast("timestamp_ntz"),
    )
    spec = LoadSpec(target_id="survey_id", required=["survey_date", "survey_name"], cuts={"survey_name": 100})
    return load(fitted, spec, surveys, "new_survey_id")


class UnknownQuestionType(ValueError):
    """A question names a type that does not exist; the whole batch is refused."""


class AmbiguousQuestionType(ValueError):
    """A question names a type that exists more than once; the whole batch is refused."""


def load_questions(batch: DataFrame, question_types: DataFrame, questions: DataFrame) -> DataFrame:
    """batch (seq, question_name, type_name) -> question rows with new ids and type ids.

    Raises ``UnknownQuestionType`` or ``AmbiguousQuestionType`` before anything is
    numbered when any type name matches no type or several (the check is one semi-anti join, not a loop).
    """
    types = question_types.select(name_key("question_type_name").alias("_k"), "question_type_id")
    keyed = batch.withColumn("_k", name_key("type_name"))
    unknown = keyed.join(types, "_k", "left_anti")
    if not unknown.isEmpty():
        names = [r.type_name for r in unknown.select("type_name").distinct().limit(5).collect()]
        raise UnknownQuestionType(f"unknown question type(s): {names}")
    several = types.groupBy("_k").count().filter("count > 1")
    ambiguous = keyed.join(several, "_k", "left_semi").select("type_name").first()
    if ambiguous:
        raise AmbiguousQuestionType(f"several question types are named {ambiguous.type_name!r}")
    resolved = keyed.join(types, "_k").drop("_k")
    spec = LoadSpec(target_id="question_id", required=["question_name"], cuts={"question_name": 150})
    return load(resolved, spec, questions, "new_question_id")


def load_question_batches(batch: DataFrame, question_types: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions entered in many batches: seq, new_question_id, question_type_id and reject_reason.

    ``batch`` has seq, question_name, type_name and ``entered``, which is equal for the questions of one
    batch.  A question without name, or whose type is unknown or ambiguous, refuses its whole
    batch: the others in it get the reason 'refused:batch'.
    """
    spec = LoadSpec(
        target_id="question_id", required=["question_name"], cuts={"question_name": 150},
        lookups=[Lookup("question_type", question_types, [KeyPart("type_name", "question_type_name", True)], "question_type_id", "question_type_id")],
    )

    def refused(valid: DataFrame) -> DataFrame:
        failed = validate(batch, spec).where("reject_reason is not null").select(F.col("entered").alias("failed")).distinct()
        return valid.join(failed, F.col("entered").eqNullSafe(F.col("failed"))).select("seq", F.lit("refused:batch").alias("rule_reason"))

    return load(batch, spec, questions, "new_question_id", refused).select("seq", "new_question_id", "question_type_id", "reject_reason")
