import tracemalloc

import pyarrow as pa
import pytest

from flatscope.llm import toxicity


@pytest.mark.parametrize("scoring", [False, True])
def test_a_batch_is_not_copied_as_a_whole(spark, scoring):
    score = toxicity.scorer(spark, toxicity.ToxicityModel({1: 0.5}, 0.0)).func if scoring else toxicity._features
    batch = pa.array(["word " * 4000] * 1000)  # 20 MB
    tracemalloc.start()
    try:
        assert sum(map(len, score(iter([batch])))) == 1000
        assert tracemalloc.get_traced_memory()[1] < 5 << 20
    finally:
        tracemalloc.stop()
