"""Verify that every query with a reference SQL implementation matches its result exactly.

Query planning dominates the runtime on data this small, so queries run concurrently.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from studylake.queries import all_queries
from studylake.queries.sql import stated_results
from tests.support import assert_tables_equal, overriding, run_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if name in stated_results()
}
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if not query.__module__.endswith("_steps")
]

# Cartesian products, nested loop joins and Python UDFs, except the UDF that numbers CSV records.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow(?! number_records)"
)


@contextmanager
def comparisons(request, spark, data_dir):
    """Submit a comparison for each selected test in the class and yield the futures by query name."""

    def assert_matches_reference(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not UNSCALABLE_OPERATOR_PATTERN.findall(plan)
        assert_tables_equal(result_df, run_reference_sql(name, data_dir))

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(assert_matches_reference, name) for name in query_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


class TestOnRealisticData:
    @pytest.fixture(scope="class")
    @classmethod
    def running(cls, request, spark, small_data):
        with comparisons(request, spark, small_data) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql(self, running, name):
        running[name].result()


class TestOnDirtyDataWithNothingBroadcastOrCoalesced:
    @pytest.fixture(scope="class")
    @classmethod
    def running(cls, request, spark, dirty_data):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
        with overriding(spark, conf), comparisons(
            request, spark, dirty_data
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", END_TO_END_QUERIES)
    def test_query_matches_reference_sql(self, running, name):
        running[name].result()
