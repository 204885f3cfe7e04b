"""Attach predictions to the requests they were made for, and shape delivery rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore.functions import encoders as enc

REQUEST_SIDE = ["appOrSite", "bidfloor", "timestamp", "os", "size", "type", "interests", "media",
                "exchange", "publisher", "label"]


def attach_predictions(predictions: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Left outer equi-join on the real request key.

    Both sides are shuffled on the key (or the small side broadcast, when
    adaptive execution measures it small); repeats on either side multiply.
    """
    req_cols = [c for c in REQUEST_SIDE if c in requests.columns]
    req = requests.select(key, *[enc.ident(c) for c in req_cols])
    joined = predictions.join(req, on=key, how="left")
    return joined.select(*[enc.ident(c) for c in predictions.columns], *[enc.ident(c) for c in req_cols])


def shape_output(joined: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Predicted click first as ``label``, then the raw request columns with
    ``size`` as text; the true label, run id and probability are dropped."""
    return joined.select(
        F.expr(enc.prediction_to_boolean_sql(prediction_col)).alias("label"),
        "request_id",
        "appOrSite",
        "bidfloor",
        "timestamp",
        "os",
        F.expr(enc.array_to_text_sql("size")).alias("size"),
        "type",
        "interests",
        "media",
        "exchange",
        "publisher",
    )
