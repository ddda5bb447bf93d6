"""Classify dead letters by cause, using manually labelled examples as training data."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, lit, try_divide

from pairloom.functions.arithmetic import calendar_day
from pairloom.models.payload_features import payload_tokens
from pairloom.operators.dead_letters import deduplicate_dead_letters
from pairloom.session import cached
from pairloom.sources.folders import write_new

HELD_OUT_DAYS = 3
HASHED_FEATURES = 2**12


@dataclass(frozen=True)
class CauseModel:
    """Naive Bayes classifier over payload tokens. Trains in one pass and tolerates label noise."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, dead_letters: DataFrame) -> Self:
        """Fit on dead letters that have a ``cause``. If there are none, the model predicts null."""
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
        )
        payload_counts = (
            dead_letters.filter(col("cause").isNotNull())
            .groupBy("payload", "cause")
            .count()
        )
        with cached(_with_tokens(payload_counts)) as examples:
            if examples.isEmpty():
                return cls(PipelineModel([hashing_tf]))
            indexer = StringIndexer(inputCol="cause", outputCol="label").fit(examples)
            label_converter = IndexToString(
                inputCol="prediction", outputCol="predicted_cause"
            )
            classifier = NaiveBayes(weightCol="count", smoothing=0.1)
            pipeline = Pipeline(
                stages=[
                    hashing_tf,
                    classifier,
                    label_converter.setLabels(indexer.labels),
                ]
            )
            return cls(pipeline.fit(indexer.transform(examples)))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    def label(self, dead_letters: DataFrame) -> DataFrame:
        """Add a ``predicted_cause`` column based only on the payload."""
        predictions = self.pipeline.transform(_with_tokens(dead_letters))
        if "predicted_cause" not in predictions.columns:
            predictions = predictions.withColumn(
                "predicted_cause", lit(None).cast("string")
            )
        return predictions.select(*dead_letters.columns, "predicted_cause")


def _with_tokens(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.withColumn("tokens", payload_tokens(col("payload")))


def label_backlog(backlog: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train with the latest days held out, label every dead letter and evaluate on the holdout.

    Writes the model, the labelled dead letters and the accuracy metrics to a new ``output_dir``,
    and returns the labelled dead letters and the metrics.
    """
    day = calendar_day(col("appended_at"))
    days_ago = date_diff(lit(backlog.agg(F.max(day)).first()[0]), day)
    dead_letters = deduplicate_dead_letters(
        backlog.withColumn("held_out", days_ago < HELD_OUT_DAYS),
        "held_out",
        "payload",
        "cause",
    )
    model = CauseModel.train(dead_letters.filter(~col("held_out")))
    model.save(f"{output_dir}/model")
    labelled = write_new(
        model.label(dead_letters).drop("payload"), f"{output_dir}/labelled"
    )
    return labelled, write_new(held_out_accuracy(labelled), f"{output_dir}/accuracy")


def held_out_accuracy(labelled: DataFrame) -> DataFrame:
    """Compute holdout accuracy per cause, plus an overall row where ``cause`` is null."""
    return (
        labelled.filter(col("held_out") & col("cause").isNotNull())
        .withColumn("agrees", col("predicted_cause") == col("cause"))
        .rollup("cause")
        .agg(count("*").alias("letters"), count_if("agrees").alias("correct"))
        .withColumn("accuracy", try_divide("correct", "letters"))
    )
