import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tidegauge.llm.sampling import sample_by_lowest_hash


@pytest.mark.parametrize(
    ("total", "size"), [(0, 5), (3, 5), (50_000, 1), (50_000, 400)]
)
def test_prefiltered_sample_matches_sort_and_limit(spark, total, size):
    df = spark.range(total)
    hash_col = F.xxhash64("id")
    assert to_sorted_tuples(
        sample_by_lowest_hash(df, hash_col, size)
    ) == to_sorted_tuples(df.orderBy(hash_col).limit(size))
