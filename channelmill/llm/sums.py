"""Distributed summation of a model-sized matrix over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.llm.arrays import to_list_array


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over the Arrow batches of a non-empty DataFrame. Only the total is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"height": [len(total)], "cells": to_list_array(total.reshape(1, -1))}
            )

    partial_sums = df.mapInArrow(sum_partition, "height long, cells array<double>")
    height, flat_total = partial_sums.agg(
        F.max("height"), Summarizer.sum(array_to_vector("cells"))
    ).first()
    return flat_total.toArray().reshape(height, -1)
