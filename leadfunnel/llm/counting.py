"""Count a fixed set of features across all texts in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.batches import map_arrow_batches, iter_text_chunks

# The square root of a count has a standard deviation of about 0.5; this allows four standard deviations.
NOISE_MARGIN = 2.0

FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray | int]]


def count_text_features(
    docs: DataFrame, n_features: int, extract_features: FeatureExtractor
) -> np.ndarray:
    """Return the total weight of each feature index below `n_features`.

    `extract_features` returns feature indices and their integer weights. Each task pre-aggregates its counts before
    the shuffle, and only the `n_features` totals are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                features, weights = extract_features(texts)
                # Unpickled arrays have their own dtype instance, which makes np.add.at much slower without the view.
                np.add.at(
                    counts, features, np.asarray(weights, np.int64).view(counts.dtype)
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_arrow_batches(
        docs.select("text"), count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["feature"].to_numpy(), totals["n"].to_numpy(), n_features)
