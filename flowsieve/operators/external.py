"""Score flows on the executors with a user-supplied scoring object.

The object needs ``predict_proba(frame)`` and ``classes_``; when it has
``feature_names_in_``, only those columns are passed, in that order.  The
positive class is the one named 'Malicious', else 1.  The object travels to
the executors with the task closure and scores whole Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from flowsieve.functions.columns import clean_features, predicted_label
from flowsieve.schema import FEATURES, MALICIOUS


def positive_index(classes) -> int:
    classes = list(classes)
    if MALICIOUS in classes:
        return classes.index(MALICIOUS)
    if 1 in classes:
        return classes.index(1)
    raise ValueError(f"no class of {classes} stands for malicious flows")


def score_with_object(flows: DataFrame, model, id_col: str = "flow_id") -> DataFrame:
    """flow_id, p = P(Malicious) and predicted for every row of ``flows``."""
    named = getattr(model, "feature_names_in_", None)
    feats = list(FEATURES if named is None else map(str, named))
    missing = [f for f in feats if f not in flows.columns]
    if missing:
        raise ValueError(f"model needs absent columns: {missing}")
    pos = positive_index(model.classes_)
    schema = StructType([StructField(id_col, LongType()), StructField("p", DoubleType())])

    def score(batches):
        for pdf in batches:
            proba = np.asarray(model.predict_proba(pdf[feats]))[:, pos].astype(np.float64)
            if np.isnan(proba).any():
                raise ValueError("model returned NaN probabilities")
            yield pd.DataFrame({id_col: pdf[id_col].astype("int64"), "p": proba})

    clean = flows.select(id_col, *clean_features(feats))
    return clean.mapInPandas(score, schema).withColumn("predicted", predicted_label("p"))
