import pytest

from forkcast import passing_tables
from forkcast.llm.metric_search import build_index
from forkcast.llm.metric_store import read_index, write_index
from tests.llm.corpus import embeddings
from tests.llm.test_metric_search import brute_force_knn, make_clustered_vectors


def test_saved_index_loads_in_new_session_after_scratch_table_cleanup(spark, tmp_path):
    matrix = make_clustered_vectors(600, 6)
    path = str(tmp_path / "index")
    matrix[::3] = matrix[1]
    rows = list(enumerate(matrix.tolist()))
    query_rows = list(enumerate(make_clustered_vectors(30, 6, seed=1).tolist(), 590))
    with passing_tables(spark):
        write_index(
            build_index(
                embeddings(spark, rows), scale=300, page_size=8, values_per_task=16 * 50
            ),
            path,
        )

    new_session = spark.newSession()
    actual = (
        read_index(new_session, path)
        .search(embeddings(new_session, query_rows), k=7)
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force_knn(query_rows, rows, 7, scale=300)


def test_empty_index_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    index = build_index(embeddings(spark, []))
    path = str(tmp_path / "index")
    write_index(index, path)
    with pytest.raises(FileExistsError):
        write_index(index, path)
    assert (
        read_index(spark, path).search(embeddings(spark, [(1, [1.0])])).collect() == []
    )


def test_read_rejects_partially_written_index(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    with pytest.raises(FileNotFoundError, match="no complete index"):
        read_index(spark, str(tmp_path))
