"""Streaming recovery tests: fail each job at each output table in turn, restart it, add late files and rerun it."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables, write_table
from tillwind.plain_sql import load_sql
from tillwind.sinks.table import Table
from tillwind.sources.batches import replay
from tillwind.sources.files import Folder
from tillwind.streaming.jobs import STREAM_JOBS, start_job
from tillwind.streaming.runner import await_termination, start

SIDE_OUTPUTS = {
    "weather_append": (
        "quarantine",
        ["feed", "response_id", "position", "reason"],
        load_sql("weather_rejects"),
    ),
    "city_weather_windows": (
        "stale",
        ["response_id"],
        f"""SELECT response_id FROM ({load_sql("loadable_readings")})
            WHERE feed = 'current' AND reading_time < queried_at - INTERVAL 2 HOUR""",
    ),
    "customer_week_totals": (
        "set_aside",
        ["order_number"],
        """SELECT order_number FROM order_facts LEFT JOIN date_dimension ON sk_date = fk_order_date
           WHERE fk_customer IS NULL OR year_week IS NULL""",
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Map each selected job to its recovery scenario's future. Scenarios are latency-bound, so run concurrently."""
    tables = generate_edge_case_tables()
    pending_failures = set()
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        if folder.path in pending_failures:
            pending_failures.remove(folder.path)
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    def run_scenario(name, data_dir, output_dir):
        job = STREAM_JOBS[name]

        def write_input_part(part):
            for table in job.streams:
                write_table(
                    data_dir, table, tables[table][part::3], f"part-{part}.parquet"
                )

        def run_job():
            await_termination(start_job(job, spark, str(data_dir), str(output_dir)))

        for table in tables.keys() - set(job.streams):
            write_table(data_dir, table, tables[table])
        write_input_part(0)
        run_job()

        write_input_part(1)
        table_paths = {
            Table(spark, str(folder.parent)).path
            for folder in output_dir.glob("*/data")
        }
        pending_failures.update(table_paths)
        while table_paths & pending_failures:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_job()
        write_input_part(2)
        run_job()
        files_before_rerun = set(output_dir.glob("*/data/*"))
        run_job()
        assert set(output_dir.glob("*/data/*")) == files_before_rerun
        assert_matches_sql(
            job.result(spark, str(output_dir)),
            load_sql(f"stream_{name}"),
            str(data_dir),
        )
        if name in SIDE_OUTPUTS:
            table, columns, sql = SIDE_OUTPUTS[name]
            assert_matches_sql(
                Table(spark, str(output_dir / table)).read().select(*columns),
                sql,
                str(data_dir),
            )

    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.originalname == "test_recovery"
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        return {
            name: pool.submit(
                run_scenario,
                name,
                tmp_path_factory.mktemp("data"),
                tmp_path_factory.mktemp("output"),
            )
            for name in job_names
        }


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_recovery(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("files", [None, 2, 4])
def test_replay_delivers_all_rows_in_at_least_three_batches(spark, tmp_path, files):
    products = [(product_id, "Box") for product_id in range(20)]
    for part in range(files or 1):
        write_table(
            tmp_path,
            "product_dimension",
            products[part :: files or 1],
            files and f"part-{part}.parquet",
        )
    batch_sizes = []
    stream = replay(spark, str(tmp_path), "product_dimension")
    await_termination(
        start(
            stream,
            lambda df, batch: batch_sizes.append(df.count()),
            f"{tmp_path}/progress",
        )
    )
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == len(products)


def test_job_with_trigger_interval_processes_new_files(spark, tmp_path):
    sales = generate_edge_case_tables()["bakery_sales"]
    job = STREAM_JOBS["quality_counters"]
    output_dir = str(tmp_path / "output")
    write_table(tmp_path, "bakery_sales", sales[:10], "first.parquet")
    (query,) = start_job(
        job, spark, str(tmp_path), output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert (
            job.result(spark, output_dir).groupBy().sum("total_rows").first()[0] == 10
        )
        write_table(tmp_path, "bakery_sales", sales[10:25], "_second.parquet")
        landing_dir = tmp_path / "bakery_sales.parquet"
        (landing_dir / "_second.parquet").rename(landing_dir / "second.parquet")
        query.processAllAvailable()
        assert (
            job.result(spark, output_dir).groupBy().sum("total_rows").first()[0] == 25
        )
    finally:
        query.stop()
