"""Stub networks for counting inference inputs and injecting failures into a running job."""

import os
from types import SimpleNamespace

from pyspark import Accumulator, TaskContext
from pyspark.sql import SparkSession

from photomill.functions.preprocessing import SYMMETRIC


def counting_network(spark: SparkSession) -> tuple[SimpleNamespace, Accumulator]:
    image_count = spark.sparkContext.accumulator(0)

    def predict(batch):
        image_count.add(len(batch))
        return batch

    return _tiny_network(predict), image_count


def failing_network() -> SimpleNamespace:
    def predict(batch):
        raise RuntimeError("The network is out of order")

    return _tiny_network(predict)


def crashing_network() -> SimpleNamespace:
    """Return a network that kills its worker process on the first attempt of each task."""

    def predict(batch):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return batch

    return _tiny_network(predict)


def _tiny_network(predict) -> SimpleNamespace:
    return SimpleNamespace(
        input_size=(2, 2), preprocessing=SYMMETRIC, load=lambda: predict
    )
