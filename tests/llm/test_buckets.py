import pyarrow as pa
from pyspark.sql import functions as F

from starsift.llm.buckets import find_verified_components


def test_large_bucket_is_verified_at_linear_cost_without_missing_matches(spark, frame):
    """Members below 5,000 all match each other. 5,000 matches only 1,234; 5,001 has no match."""
    examined_count = spark.sparkContext.accumulator(0)

    def verify(batches):
        for tile in (
            tile for batch in batches for tile in batch["members"].to_pylist()
        ):
            examined_count.add(len(tile))
            edges = [(member, tile[0]) for member in tile[1:] if member < 5_000]
            edges += [(5_000, 1_234)] * ({5_000, 1_234} <= set(tile))
            yield pa.record_batch(
                list(map(list, zip(*edges))), names=["source", "target"]
            )

    entries = spark.range(5_002).selectExpr(
        "explode(array(1L, 2L)) AS bucket", "id AS member"
    )
    large_buckets = frame([(1, 100), (2, 100)], "bucket long, chunks long")
    components = dict(
        find_verified_components(
            entries, large_buckets, F.col("member"), verify, 50
        ).collect()
    )
    assert components.keys() == set(range(5_001)) and len(set(components.values())) == 1
    assert examined_count.value < 2.1 * entries.count()
