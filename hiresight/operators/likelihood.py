"""How likely an application is to end in a hire, learned from earlier applications."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.schemas import HIRED

_CLASSES = ["department", "role", "source"]
_FEATURES = 1 << 14


def application_traits() -> Column:
    """What the model sees of an applicant, as a list of words such as ``role=data engineer``.

    Department, role, channel and skills are compared in lower case without outer spaces; experience and
    quality score come in steps. A missing value is a trait of its own, one never seen before has no effect.
    """
    def trait(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("?")))
    skills = F.filter(F.transform(F.split(F.lower("skills"), ","), F.trim), lambda s: s != "")
    return F.concat(
        F.array(*(trait(c, F.lower(F.trim(c))) for c in _CLASSES), trait("experience", F.floor(F.col("experience_years") / 5)),
                trait("quality", F.floor(F.col("quality_score") / 10))),
        F.coalesce(F.transform(skills, lambda s: trait("skill", s)), F.array().cast("array<string>")))


def learn_hire_likelihood(applications: DataFrame, regularisation: float = 0.003) -> PipelineModel:
    """Fit the model on ``applications`` whose outcome is known; save it with ``model.write().save(path)``."""
    known = applications.select(application_traits().alias("traits"), (F.col("current_stage") == HIRED).cast("double").alias("label"))
    steps = [HashingTF(inputCol="traits", outputCol="features", numFeatures=_FEATURES, binary=True),
             LogisticRegression(regParam=regularisation, maxIter=50)]
    return Pipeline(stages=steps).fit(known)


def score_hire_likelihood(applications: DataFrame, model: PipelineModel) -> DataFrame:
    """``id`` and ``hire_probability`` (0 to 1) of every application."""
    scored = model.transform(applications.select("id", application_traits().alias("traits")))
    return scored.select("id", vector_to_array("probability")[1].alias("hire_probability"))
