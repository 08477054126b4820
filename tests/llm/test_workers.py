import pytest

from tillhouse.llm import queries
from tillhouse.llm.workers import BATCH_SETTINGS

(BATCH_BYTES,) = BATCH_SETTINGS


@pytest.mark.parametrize(
    "query",
    [queries.backoff_scores, queries.nearest_vectors, queries.without_repeated_spans],
)
def test_session_batch_size_is_preserved_and_does_not_affect_results(
    spark, sample_archive, query
):
    def run_with_batch_size(batch_size: str) -> list[tuple]:
        session = spark.newSession()
        session.conf.set(BATCH_BYTES, batch_size)
        rows = sorted(map(tuple, query(session, sample_archive).collect()))
        assert session.conf.get(BATCH_BYTES) == batch_size
        return rows

    assert run_with_batch_size("8k") == run_with_batch_size("64m")
