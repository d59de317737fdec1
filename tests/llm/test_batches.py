import pytest
from pyspark.sql import functions as F

from wingweather.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    CHUNK_BYTES,
    map_batches,
    configure_arrow_batch_size,
)


@pytest.mark.parametrize("own_size, chunks", [(None, 4), ("12m", 12)])
def test_arrow_batch_size_uses_default_unless_set_in_session(spark, own_size, chunks):
    session = spark.newSession()
    if own_size:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_size)
    configure_arrow_batch_size(session)

    texts_df = session.range(300, numPartitions=1).selectExpr(
        "lpad(id, 100000, 'x') AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: [{"size": [b.nbytes for b in batches]}], "size long"
    )
    assert sizes_df.agg(F.max("size")).first()[0] == pytest.approx(
        chunks * CHUNK_BYTES, rel=0.1
    )
