"""Test that every job with a reference SQL query matches it and has a scalable physical plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from lotbook import Settings, crosscheck
from lotbook.jobs import JOBS
from lotbook.operators.running import MAX_GROUP_ROWS_CONF
from tests.compare import assert_matches_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Run the edge-case dataset with non-default session settings, since results must not depend on them.
SESSION_CONF = {
    "sample": {},
    "awkward": {
        MAX_GROUP_ROWS_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
}


@pytest.fixture(scope="module", params=SESSION_CONF)
def runs(request, spark) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield the data directory and a future per selected job. Jobs run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    for key, value in SESSION_CONF[request.param].items():
        session.conf.set(key, value)

    def run_job(name: str) -> DataFrame:
        result_df = JOBS[name](session, data_dir, Settings(database=name))
        result_df.collect()
        return result_df

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected_jobs = [case["name"] for case in cases if case["runs"] == request.param]
    pool = ThreadPoolExecutor(max_workers=4)
    yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in crosscheck.statement_files()]
)
def test_job_matches_reference_sql(runs, name, awkward_dir, capsys):
    data_dir, futures = runs
    result_df = futures[name].result()
    assert_matches_sql(result_df, data_dir, name, may_be_empty=data_dir == awkward_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
