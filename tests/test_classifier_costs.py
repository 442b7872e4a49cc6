"""Test how often tuning and fitting read and convert their examples."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, udf

from tallymill.classify import models
from tallymill.classify.models import FOREST
from tallymill.operators.execution import cached
from tallymill.plans import classifiers

SMALL_FOREST = replace(FOREST, grid={"trees": (2,), "depth": (2,)})


@pytest.fixture
def counted(spark):
    """Return an identity UDF and an accumulator that counts the rows it processes."""
    n_rows = spark.sparkContext.accumulator(0)
    return udf(lambda value: n_rows.add(1) or value, "int"), n_rows


@pytest.fixture
def n_converted(counted, monkeypatch):
    """Return an accumulator that counts array-to-vector conversions."""
    (counting_udf, n_rows), convert = counted, models.array_to_vector
    monkeypatch.setattr(
        models,
        "array_to_vector",
        lambda name: convert(F.slice(name, 1, counting_udf(size(name)))),
    )
    return n_rows


def test_dataframe_stays_cached_until_last_reference_is_released(spark):
    df = spark.range(3)
    first, second = cached(df), cached(df)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
    with cached(df.persist()):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()


def test_tuning_and_refitting_vectorize_each_row_once(spark, odd_dir, n_converted):
    metrics = classifiers.tuned_model_metrics(spark, odd_dir, SMALL_FOREST).first()
    assert n_converted.value == metrics.n_train + metrics.n_test
