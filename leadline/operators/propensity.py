"""Lead conversion propensity: score open leads with a model of settled outcomes.

A lead is *settled* once its attribution window has closed before the data cutoff
(the latest attributed signing day): it either converted or can no longer be
credited. Settled leads train a logistic regression (Spark ML, distributed gradient
steps) on the lead's channel, product line, region and creation month, and on how many
leads its person had created up to that day. Open leads, unconverted and still inside their window,
get the model's probability of converting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.sources.checkpoints import materialize

CATEGORICAL = ["source", "vertical", "region", "month_of_year"]
OUTPUT_COLUMNS = ["lead_id", "lead_date", "email", "vertical", "source", "region", "propensity"]


def lead_features(mart: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """One row per lead with its features, label and whether its outcome is settled."""
    leads = (mart.groupBy("lead_id")
             .agg(F.first("lead_date").alias("lead_date"), F.first("email").alias("email"),
                  F.first("vertical").alias("vertical"), F.first("source").alias("source"),
                  F.first("region").alias("region"),
                  F.max(F.col("is_converted").cast("int")).alias("label")))
    so_far = Window.partitionBy("email").orderBy("lead_date")
    per_day = (leads.groupBy("email", "lead_date").agg(F.count(F.lit(1)).alias("day_leads"))
               .select("email", "lead_date", F.sum("day_leads").over(so_far).alias("person_leads")))
    cutoff = mart.agg(F.max("signed_date").alias("cutoff"))
    settled = F.date_add("lead_date", window_days) <= F.col("cutoff")
    return (leads.join(per_day, ["email", "lead_date"], "left").crossJoin(F.broadcast(cutoff))
            .where(F.col("lead_date").isNotNull())
            .select("lead_id", "lead_date", "email", "vertical", "source", "region",
                    F.date_format("lead_date", "MM").alias("month_of_year"),
                    F.log1p(F.coalesce("person_leads", F.lit(1)).cast("double")).alias("person_leads_log"),
                    F.col("label").cast("double").alias("label"),
                    settled.alias("settled"), F.col("label").alias("converted")))


def propensity_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["person_leads_log"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_propensity(features: DataFrame):
    return propensity_pipeline().fit(features.where(F.col("settled")))


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("propensity", vector_to_array("probability")[1])


def lead_conversion_propensity(mart: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Open leads with their modelled probability of converting; none as long as no lead is settled."""
    # Training reads the features once per categorical column and for the model.
    features = materialize(lead_features(mart, window_days), "lead_features")
    if features.where(F.col("settled")).isEmpty():
        return features.limit(0).withColumn("propensity", F.lit(None).cast("double")).select(*OUTPUT_COLUMNS)
    model = fit_propensity(features)
    open_leads = features.where(~F.col("settled") & (F.col("converted") == 0))
    return score(model, open_leads).select(*OUTPUT_COLUMNS)
