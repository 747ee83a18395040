"""Check each query against its reference SQL, where one is defined."""

import pytest

from tests.support.compare import assert_matches_sql
from topicmill.queries import (
    curation,
    evaluation,
    history,
    labels,
    scoring,
    splits,
    streams,
    tokens,
    training,
)

WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        curation,
        evaluation,
        history,
        labels,
        scoring,
        splits,
        streams,
        tokens,
        training,
    )
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
}
NONEMPTY_ON_EMPTY_INPUT = [
    "corpus_validation",
    "label_threshold_report",
    "split_summary",
    "held_out_accuracy",
    "periodic_evaluation",
    "gradient_step",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", NONEMPTY_ON_EMPTY_INPUT)
def test_summary_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    query, sql = WITH_SQL[name]
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
