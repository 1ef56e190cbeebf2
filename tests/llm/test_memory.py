"""What a task holds at once stays small, however many rows it has."""

import pyarrow as pa
from pyspark.sql import functions as F

from civicflow.llm import words
from civicflow.llm.stages import write_in_small_batches

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])


def test_python_gets_the_rows_of_a_written_table_in_small_batches(spark, tmp_path):
    docs = spark.range(0, 6000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text"))  # 12 MB in one task
    write_in_small_batches(docs.mapInArrow(_batch_sizes, "n bigint, size bigint"), str(tmp_path / "t"))
    n, largest = spark.read.parquet(str(tmp_path / "t")).agg(F.sum("n"), F.max("size")).first()
    assert n == 6000
    assert largest < 3 << 20
    assert spark.conf.get(BATCH_BYTES, None) is None


def test_a_batch_size_that_was_set_is_set_again(spark, tmp_path):
    spark.conf.set(BATCH_BYTES, "5000000")
    try:
        write_in_small_batches(spark.range(3), str(tmp_path / "t"))
        assert spark.conf.get(BATCH_BYTES) == "5000000"
    finally:
        spark.conf.unset(BATCH_BYTES)


def test_powers_grow_with_what_is_hashed(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    short = words.hashed_words(pa.array(["one two three"]), words.NON_SPACE)[0]
    assert max(map(len, words._powers.values())) < 100
    longer = words.hashed_words(pa.array(["one two three " * 1000]), words.NON_SPACE)[0]
    assert longer[:3].tolist() == short.tolist()
    assert len(words._power_table(3, 0)) == 0
    assert words._power_table(3, 5).tolist() == [1, 3, 9, 27, 81]
