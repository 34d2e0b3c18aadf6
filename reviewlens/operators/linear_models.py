"""Scoring whole reviews with linear models.

Every tuned model, logistic or naive Bayes, says "positive" where a weighted sum of lexicon
counts and term counts is above zero. A review is therefore scored where it is read, by one
product of its sparse vector with the weights of all models that apply to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators.features import LEXICON_FEATURES
from reviewlens.session import share_package

LEAD = len(LEXICON_FEATURES)
# Weighted term entries that a task holds at a time.
ENTRIES = 1 << 22


@dataclass
class Weights:
    """Weights of several models, one column each, on raw lexicon counts and term counts."""

    lexicon: np.ndarray  # (LEAD, models)
    terms: np.ndarray  # (NUM_BUCKETS, models)
    intercept: np.ndarray  # (models,)

    @classmethod
    def side_by_side(cls, parts: list[Weights]) -> Weights:
        return cls(
            np.concatenate([p.lexicon for p in parts], axis=1),
            np.concatenate([p.terms for p in parts], axis=1),
            np.concatenate([p.intercept for p in parts]),
        )


def vector_columns(lexicon: bool = True) -> list[Column]:
    """``lex, idx, val`` of a scored frame with ``raw_features``; no lexicon counts if not wanted."""
    entries = F.unwrap_udt("raw_features")
    counts = [F.col(c).cast("double") for c in LEXICON_FEATURES] if lexicon else [F.lit(0.0)] * LEAD
    return [F.array(*counts).alias("lex"), entries["indices"].alias("idx"), entries["values"].alias("val")]


def _product(batch: pa.RecordBatch, weights: Weights) -> np.ndarray:
    lens = pc.list_value_length(batch.column("idx")).to_numpy(zero_copy_only=False)
    idx = batch.column("idx").flatten().to_numpy()
    val = batch.column("val").flatten().to_numpy()
    out = batch.column("lex").flatten().to_numpy().reshape(-1, LEAD) @ weights.lexicon + weights.intercept
    ends = np.cumsum(lens)
    most = max(1, ENTRIES // max(1, out.shape[1]))
    low = 0
    while low < len(lens):
        first = ends[low] - lens[low]
        high = max(low + 1, int(np.searchsorted(ends, first + most, side="right")))
        part, filled = slice(first, ends[high - 1]), lens[low:high] > 0
        if filled.any():
            starts = (ends[low:high] - lens[low:high] - first)[filled]
            out[low:high][filled] += np.add.reduceat(weights.terms[idx[part]] * val[part, None], starts, axis=0)
        low = high
    return out


def with_margins(rows: DataFrame, models: dict[str, Weights], by: str = "category") -> DataFrame:
    """Adds ``margins``: one weighted sum for each model of the row's ``by`` value.

    ``rows`` holds ``lex, idx, val`` (see ``vector_columns``), which are dropped. Rows whose
    ``by`` value has no models are left out.
    """
    share_package(rows.sparkSession)
    sent = rows.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(by)).to_pylist():
                if name not in sent.value:
                    continue
                part = batch.filter(pc.equal(batch.column(by), name))
                margins = _product(part, sent.value[name])
                borders = np.arange(len(margins) + 1, dtype=np.int32) * margins.shape[1]
                lists = pa.ListArray.from_arrays(borders, margins.ravel())
                yield part.drop_columns(["lex", "idx", "val"]).append_column("margins", lists)

    kept = rows.drop("lex", "idx", "val")
    return rows.mapInArrow(score, kept.withColumn("margins", F.array(F.lit(0.0))).schema)
