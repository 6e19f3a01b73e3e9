"""Withdrawal risk: a model of which current course enrolments end in withdrawal."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF, age_at, days_between
from campuslake.plans.context import RunContext

CATEGORICAL = ["e_level", "ei_ilraimtype", "e_reason", "module_level", "programme_status", "category"]
NUMERIC = ["start_offset", "start_month", "planned_days", "has_planned_end", "age_at_start"]


def course_features(ctx: RunContext) -> DataFrame:
    """Model inputs for every current-state course enrolment.

    Features come from the enrolment itself (level, aim type, fee reason,
    when it started, its planned length), its programme enrolment's status,
    its module's level and the learner's category and age at the start.
    The enrolment's own status, end dates and version time are never used.
    Each lookup is a left join on its key, so every course keeps one row.
    """
    e = ctx.enrolments
    cs = e.where(F.col("e_type") == F.lit("CS"))
    programmes = e.where(F.col("e_type") == F.lit("PR")).select(
        F.col("e_id").alias("e_parent"), F.col("e_status").alias("programme_status")
    )
    modules = ctx.tables.modules.select(F.col("m_id").alias("e_module"), F.col("m_level").alias("module_level"))
    learners = ctx.tables.learners.select(F.col("student_id").alias("e_student"), "category", "dob")
    df = cs.join(programmes, "e_parent", "left").join(modules, "e_module", "left").join(learners, "e_student", "left")
    planned = days_between(F.col("e_start"), F.col("ei_q17"))
    return df.select(
        "e_id",
        "e_status",
        "e_start",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        (F.year("e_start") - F.lit(ctx.year.ay_startyear)).cast("double").alias("start_offset"),
        F.month("e_start").cast("double").alias("start_month"),
        F.coalesce(planned, F.lit(0)).cast("double").alias("planned_days"),
        planned.isNotNull().cast("double").alias("has_planned_end"),
        F.coalesce(age_at(F.col("dob"), F.col("e_start")), F.lit(0)).cast("double").alias("age_at_start"),
    )


def training_rows(ctx: RunContext, features: DataFrame) -> DataFrame:
    """Finished courses that started before the current year: completed (0) or withdrawn (1)."""
    return features.where(F.col("e_status").isin("2", "3") & (F.col("e_start") < ctx.year_start)).withColumn(
        "label", (F.col("e_status") == F.lit("3")).cast("double")
    )


def withdrawal_pipeline() -> Pipeline:
    """Index and one-hot encode the categories, then a regularised logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, *NUMERIC], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, standardization=True),
        ]
    )


def fit_withdrawal_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline; the training rows are kept in memory (spilling to disk)
    for the fit's several passes and released as soon as it ends."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return withdrawal_pipeline().fit(train)
    finally:
        train.unpersist()


def risk_of(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``risk``, the predicted probability of withdrawal."""
    return model.transform(rows).withColumn("risk", vector_to_array(F.col("probability"))[1])


def holdout_auc(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, seed: int = 42) -> float:
    """Area under the ROC curve on a random 20% of the training rows, trained on the other 80%."""
    ctx = RunContext(spark, root, as_of)
    rows = training_rows(ctx, course_features(ctx))
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    scored = fit_withdrawal_model(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def withdrawal_risk_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Probability of withdrawal for every current course enrolment.

    The model is trained on finished courses that started before the
    current year and applied to courses with status ``'1'``; training is
    Spark ML's distributed optimiser over the feature rows.
    """
    ctx = RunContext(spark, root, as_of)
    features = course_features(ctx)
    model = fit_withdrawal_model(training_rows(ctx, features))
    current = features.where(F.col("e_status") == F.lit("1"))
    return risk_of(model, current).select("e_id", "risk")
