"""Tests for limiting the input batch size of Python workers."""

import pyarrow as pa

from tillhouse.llm.tasks import prepare_workers, slices

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_preserve_values_and_order():
    texts = ["aaaa", None, "", "b" * 50, "cc", "dd", "ee", "ff", "gg"]
    batches = [batch.to_pylist() for batch in slices(pa.array(texts), 8)]
    assert sum(batches, []) == texts
    assert all(sum(len(text or "") for text in batch[:-1]) <= 8 for batch in batches)
    assert not list(slices(pa.array([], pa.string())))


def test_prepare_workers_limits_batch_size_unless_already_configured(spark, configure):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    prepare_workers(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(2**21)
    configure(MAX_BATCH_BYTES_KEY, "32m")
    prepare_workers(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
