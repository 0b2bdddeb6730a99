"""Train a quality classifier on labelled documents and score the full corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from stationlake.functions.sql import named_columns
from stationlake.llm.quality.kernel_ridge import (
    N_FOURIER_FEATURES,
    RIDGE_PENALTY,
    KernelModel,
    fit_kernel_model,
)
from stationlake.llm.quality.statistics import extract_features
from stationlake.llm.support.phases import materialize
from stationlake.scaling.joins import Lookup
from stationlake.scaling.parallelism import repartition_if_small


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_fourier_features: int = N_FOURIER_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> KernelModel:
    """Fit a model on all labelled documents. The label join does not shuffle the text column.

    ``labels`` has two columns: a document id and a 0/1 label. Other label values are ignored, and
    multiple labels for one id are averaged. With no labels, the model scores every text 0.5.
    """
    label_lookup = Lookup(
        labels.toDF("doc_id", "label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(label="avg(label)"))
    )
    texts = repartition_if_small(docs.select("doc_id", "text"), docs, "doc_id")
    if label_lookup.is_small:
        # Skip feature extraction for unlabelled texts, but only if filtering needs no shuffle.
        texts = label_lookup.attach(texts, ["doc_id"], "left_semi")
    features = texts.select("doc_id", extract_features("text").alias("features"))
    train_df = materialize(
        label_lookup.attach(features, ["doc_id"]).select("features", "label")
    )
    return fit_kernel_model(train_df, n_fourier_features, penalty, seed)


def predict_quality(text: str | Column, model: KernelModel) -> Column:
    """Return the predicted probability of label 1 for a text, computed without a shuffle.

    Null text is scored as an empty string.
    """
    return model.probability(extract_features(text))


def score_quality(docs: DataFrame, model: KernelModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``score`` from ``predict_quality`` on its full text.

    Produces one output row per input row, even for null or duplicate ids. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"), docs, "doc_id")
    return texts.select("doc_id", predict_quality("text", model).alias("score"))
