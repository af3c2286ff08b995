"""Test that retrying partially completed tasks does not lose, duplicate or miscount rows."""

from pyspark import TaskContext

from feedweir.operators.ordering import number_rows
from feedweir.schemas import RAW_DOCUMENTS
from feedweir.sources.stage import read_stage, write_files
from tests.helpers import settings, collect_tuples

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
IDS = list(range(100))


def create_flaky_ids_df(spark):
    """Return a DataFrame of `IDS` whose tasks emit some rows and then fail on their first attempt."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            yield batch

    return spark.range(0, len(IDS), 1, 4).mapInArrow(fail_first_attempt, "id long")


def test_append_writes_and_counts_each_row_once_after_retry(spark, warehouse):
    with settings(spark, SMALL_BATCH_CONF), warehouse.change() as txn:
        write_result = txn.append(RAW_DOCUMENTS, create_flaky_ids_df(spark))
    assert write_result.count == len(IDS)
    assert sorted(row.id for row in warehouse.read(RAW_DOCUMENTS).collect()) == IDS


def test_each_file_is_written_once_after_retry(spark, tmp_path):
    files_df = create_flaky_ids_df(spark).selectExpr(
        "string(id) AS filename", "string(id) AS content"
    )
    with settings(spark, SMALL_BATCH_CONF):
        write_files(files_df, str(tmp_path))
    staged_files = collect_tuples(
        read_stage(spark, str(tmp_path)), "filename", "content"
    )
    assert sorted(staged_files) == sorted((str(n), str(n)) for n in IDS)


def test_row_numbers_are_consecutive_after_retry(spark, hot_keys):
    with settings(spark, SMALL_BATCH_CONF):
        numbered_df = number_rows(create_flaky_ids_df(spark), ["id"], "number")
    assert sorted(collect_tuples(numbered_df)) == [(n, n + 1) for n in IDS]
