import pyarrow as pa
from pyspark.sql import functions as F

from marketstrata.llm.corpus import materialise_text_scan, text_bytes
from tests.llm.support import collect_tuples

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_scan_limits_batch_size_without_splitting_texts_and_restores_session_config(
    spark,
):
    def get_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    size = F.when(F.col("id") == 150, 9_000_000).otherwise(100_000)
    texts_df = (
        spark.range(0, 200, 1, 1)
        .select(F.repeat(F.lit("x"), size).alias("text"))
        .select(text_bytes())
    )
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    batches = [
        sizes
        for (sizes,) in collect_tuples(
            materialise_text_scan(
                texts_df.mapInArrow(get_text_sizes, "sizes array<long>"), "test"
            )
        )
    ]
    assert sorted(size for sizes in batches for size in sizes) == [100_000] * 199 + [
        9_000_000
    ]
    assert all(sum(sizes[:-1]) <= 2**22 for sizes in batches)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
