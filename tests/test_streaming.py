"""Streams end at the batch result, whatever the arrival order, the batches and the stops."""

import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.folders import Location
from shelfcast.sinks.item_parts import PARTITION_ROWS_SETTING, PairTable
from shelfcast.sinks.versions import Versions
from shelfcast.sources.tables import get_table_path
from shelfcast.streaming.alerts import OutlierAlerts
from shelfcast.streaming.ingest import CsvIngest
from shelfcast.streaming.job import read_landing_stream
from shelfcast.streaming.monitoring import ForecastErrors
from shelfcast.streaming.rollup import RollupStream
from shelfcast.streaming.scoring import RequestScoring
from tests.awkward import SALES_HEADER, make_sale
from tests.tables import (
    make_arrow_table,
    assert_same_table,
    collect_sorted_rows,
    run_statement,
)

STATEMENTS = {
    CsvIngest: "distinct_files_sales",
    RollupStream: "monthly_rollup",
    OutlierAlerts: "outlier_alerts",
    RequestScoring: "request_forecasts",
    ForecastErrors: "shop_forecast_errors",
}


class StreamHarness:
    """A landing folder and a job on it that is created anew for every start."""

    def __init__(self, spark, job_type, data_dir, folder):
        self.job_type, self.data_dir = job_type, data_dir
        self.landing = folder / "landing"
        self.folder = Location(spark, folder / "job")
        self.landing.mkdir()

    def land(self, table):
        """Add a file whose time stamp is a month older than that of the file before it."""
        number = len(list(self.landing.iterdir()))
        path = self.landing / f"{number}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_500_000_000 - number * 30 * 86_400,) * 2)

    def catch_up(self):
        job = self.job_type.create(self.folder, self.data_dir)
        arrivals = read_landing_stream(
            self.folder.spark, str(self.landing), job.source_table, 1
        )
        return job.catch_up(arrivals)


def split_randomly(data_dir, name, n_parts):
    table = pq.read_table(get_table_path(data_dir, name))
    order = np.random.default_rng(2).permutation(table.num_rows)
    return [table.take(part) for part in np.array_split(order, n_parts)]


@pytest.mark.parametrize("job_type", STATEMENTS)
def test_a_restart_with_a_replayed_batch_ends_at_the_batch_result(
    spark, awkward_dir, tmp_path, job_type
):
    stream = StreamHarness(spark, job_type, awkward_dir, tmp_path)
    *early, late = split_randomly(awkward_dir, job_type.source_table, 3)
    for part in early:
        stream.land(part)
    stream.catch_up()
    # As if the job had died after writing its second batch, but before recording that.
    commits = tmp_path / "job/checkpoint/commits"
    for name in ("1", ".1.crc"):
        (commits / name).unlink()
    stream.land(late)
    assert_same_table(
        stream.catch_up(), run_statement(awkward_dir, STATEMENTS[job_type])
    )


@pytest.mark.parametrize(
    ("job_type", "unreachable"),
    [
        (CsvIngest, "loads/00000001"),
        (RollupStream, "cells/changes/00000001"),
        (OutlierAlerts, "alerts/changes/00000001"),
        (CsvIngest, "taken/changes/00000001"),
        (ForecastErrors, "errors/changes/00000002"),
        (ForecastErrors, "sold/changes/00000000"),
    ],
)
def test_a_stop_in_the_middle_of_a_batch_loses_nothing(
    spark, sample_dir, tmp_path, monkeypatch, job_type, unreachable
):
    stream = StreamHarness(spark, job_type, sample_dir, tmp_path)
    publish = Location.publish
    for part in split_randomly(sample_dir, job_type.source_table, 2):
        stream.land(part)

    def publish_or_fail(folder, write):
        if folder.path.endswith(unreachable):
            raise OSError("storage is down")
        return publish(folder, write)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(Location, "publish", publish_or_fail)
        stream.catch_up()
    assert_same_table(
        stream.catch_up(), run_statement(sample_dir, STATEMENTS[job_type])
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job_type", [RollupStream, OutlierAlerts, RequestScoring, ForecastErrors]
)
def test_static_tables_need_not_fit_in_a_broadcast(
    spark, awkward_dir, tmp_path, job_type
):
    stream = StreamHarness(spark, job_type, awkward_dir, tmp_path)
    for part in split_randomly(awkward_dir, job_type.source_table, 2):
        stream.land(part)
    assert_same_table(
        stream.catch_up(), run_statement(awkward_dir, STATEMENTS[job_type])
    )


@pytest.mark.parametrize("job_type", STATEMENTS)
def test_a_stream_without_arrivals_has_an_empty_result(
    spark, empty_dir, tmp_path, job_type
):
    result = StreamHarness(spark, job_type, empty_dir, tmp_path).catch_up()
    assert_same_table(result, run_statement(empty_dir, STATEMENTS[job_type]))


def test_an_alert_follows_the_order_of_stamps_not_of_arrival(
    spark, awkward_dir, tmp_path
):
    stream = StreamHarness(spark, OutlierAlerts, awkward_dir, tmp_path)

    def alerts_after(units, days_late):
        stream.land(
            make_arrow_table("daily_sales", [make_sale(4, 0, 1, 5.0, units, days_late)])
        )
        return collect_sorted_rows(
            stream.catch_up(), "units_at_crossing", "final_units"
        )

    assert alerts_after(25.0, days_late=5) == [(25, 25)]
    assert alerts_after(-10.0, days_late=9) == [(25, 15)]
    assert alerts_after(-10.0, days_late=1) == []


def test_a_batch_reads_a_bounded_number_of_folders_however_many_came_before(
    spark, planted_dir, tmp_path, monkeypatch
):
    n_batches, n_folders, scan = 30, [], Versions.scan
    sales = [
        make_sale(33, n % 4, n % 12, 5.0, 9.0, days_late=n_batches - n)
        for n in range(n_batches)
    ]
    files = [
        (n, "sales", sales[0][-1], f"{SALES_HEADER}\nx,0,{n % 25},1,1,1")
        for n in range(n_batches)
    ]
    arrivals = {"daily_sales": sales, "csv_files": files}

    def counted(versions, schema, folders):
        n_folders.append(len(folders))
        return scan(versions, schema, folders)

    def run(job_type):
        (folder := tmp_path / job_type.__name__).mkdir()
        stream = StreamHarness(spark, job_type, planted_dir, folder)
        for row in arrivals[job_type.source_table]:
            stream.land(make_arrow_table(job_type.source_table, [row]))
        job = job_type.create(stream.folder, planted_dir)
        job.start(
            read_landing_stream(spark, str(stream.landing), job.source_table, 1)
        ).awaitTermination()
        return job

    with monkeypatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(Versions, "scan", counted)
        alerts, errors, ingest = pool.map(
            run, [OutlierAlerts, ForecastErrors, CsvIngest]
        )
    assert max(n_folders) <= 8
    assert collect_sorted_rows(alerts.result(), "item_id", "final_units") == [
        (item, 27) for item in range(6)
    ]
    assert collect_sorted_rows(errors.result(), "actual_units") == [
        (0,),
        (63,),
        (63,),
        (72,),
        (72,),
    ]
    assert collect_sorted_rows(ingest.result(), "shop_id") == [
        (shop,) for shop in range(25)
    ]


def test_a_few_pairs_open_only_their_parts_of_a_stored_table(spark, tmp_path, set_conf):
    set_conf(PARTITION_ROWS_SETTING, 100)
    pairs = spark.range(2000).selectExpr(
        "id % 4 AS shop_id", "id DIV 4 AS item_id", "id AS value"
    )
    PairTable.write(pairs, Location(spark, tmp_path))
    stored = PairTable(Location(spark, tmp_path))
    asked = pairs.filter("value = 77").drop("value")
    assert collect_sorted_rows(stored.rows_for(asked).attach(asked), "value") == [(77,)]
    assert len(stored.table.read().inputFiles()) == 20
    assert len(stored.table.read(stored.table.parts_of(asked)).inputFiles()) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_streamed_sales_are_only_ever_shuffled_by_cell(
    spark, awkward_dir, tmp_path, capsys
):
    stream = StreamHarness(spark, RollupStream, awkward_dir, tmp_path)
    stream.land(
        make_arrow_table(
            "daily_sales",
            [make_sale(4, 0, 1, 5.0, 1.0)] * 50 + [make_sale(4, 1, 2, 5.0, 1.0)],
        )
    )
    job = RollupStream.create(stream.folder, awkward_dir)
    query = job.start(read_landing_stream(spark, str(stream.landing), "daily_sales"))
    query.awaitTermination()
    query.explain()
    (shuffle,) = (
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    )
    assert all(key in shuffle for key in ("date_block_num", "shop_id", "item_id"))
    assert collect_sorted_rows(job.result(), "item_cnt") == [(1,), (50,)]
