import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentlens.llm.stages import run_stages
from rentlens.sources.tables import Table
from tests.support import Stopped, assert_same_rows


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stop(spark, docs, data_dir):
    raise Stopped


def test_rerun_resumes_after_failure_and_recomputes_when_input_changes(spark, tmp_path):
    def write_input(name: str, count: int) -> None:
        pq.write_table(pa.table({"doc_id": range(count)}), tmp_path / f"{name}.parquet")

    def run_pipeline(last_stage):
        stages = [("even", make_filter_stage("doc_id % 2 = 0")), ("late", last_stage)]
        return run_stages(spark, stages, str(tmp_path), f"{tmp_path}/out")

    late_stage = make_filter_stage("doc_id >= 10")
    write_input("documents", 10)
    write_input("labels", 1)
    with pytest.raises(Stopped):
        run_pipeline(stop)
    assert_same_rows(
        run_pipeline(late_stage), [("even", 10, 5, True), ("late", 5, 0, False)]
    )
    assert_same_rows(run_pipeline(stop), [("even", 10, 5, True), ("late", 5, 0, True)])
    for changed_table in ("documents", "labels"):
        write_input(changed_table, 14)
        assert_same_rows(
            run_pipeline(late_stage), [("even", 14, 7, False), ("late", 7, 2, False)]
        )
    assert_same_rows(Table(spark, f"{tmp_path}/out/late").read(), [(10,), (12,)])
