import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chicane.ingest.bootstrap import bootstrap, register_tables
from chicane.plans.telemetry import read_recent_events
from chicane.scratch import materialize, get_scratch_root
from chicane.sources import store as store_module
from chicane.sources.exports import Exports
from chicane.sources.layout import DailyTable
from chicane.sources.store import Store
from chicane.tables import (
    BEST_LAPS,
    CIRCUIT_POINTS,
    DRIVERS,
    POSITION_SPEED,
    POSITIONS,
    STORE_TABLES,
)
from tests.support import (
    at,
    create_df,
    killed_while_committing,
    collect_sorted_rows,
    write_exports,
)

SECONDS_PER_DAY = 86_400


def update(driver_number, seconds, position):
    return (1, driver_number, 10, at(seconds), position)


def make_positions_df(spark, *rows):
    return create_df(spark, POSITIONS.ddl, rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_insert_new_preserves_existing_rows_and_is_idempotent(
    spark, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(store_module, "BROADCAST_ROWS", broadcast_rows)
    store.insert_new(POSITIONS, make_positions_df(spark, update(1, 0, None)))
    for _ in range(2):
        store.insert_new(
            POSITIONS,
            make_positions_df(spark, update(1, 0, 5), update(1, SECONDS_PER_DAY, 6)),
        )
    assert collect_sorted_rows(store.scan(POSITIONS)) == [
        update(1, 0, None),
        update(1, SECONDS_PER_DAY, 6),
    ]


def test_insert_new_uses_null_safe_key_matching(spark, store):
    for speed in (200, 300):
        store.insert_new(
            POSITION_SPEED,
            create_df(spark, POSITION_SPEED.ddl, [(1, 1, 10, at(0), None, speed)]),
        )
    assert collect_sorted_rows(store.scan(POSITION_SPEED), "speed") == [(200,)]


def test_store_includes_exports_without_copying_them(spark, tmp_path):
    exported_row = dict(zip(POSITIONS.columns, update(1, 0, 3)))
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_exports(tmp_path / "exports", positions=[exported_row] * 2),
    )
    store.insert_new(
        POSITIONS, make_positions_df(spark, update(1, 0, 5), update(2, 0, 6))
    )
    assert collect_sorted_rows(store.read(POSITIONS)) == [
        update(1, 0, 3),
        update(2, 0, 6),
    ]
    assert collect_sorted_rows(store.without_exports().read(POSITIONS)) == [
        update(2, 0, 6)
    ]


def test_reads_before_and_after_write_keep_separate_snapshots_in_one_query(
    spark, store
):
    count_dfs = []
    for driver_number in (1, 2):
        store.append(POSITIONS, make_positions_df(spark, update(driver_number, 0, 1)))
        count_dfs.append(store.read(POSITIONS).groupBy("session_key").count())
    assert collect_sorted_rows(count_dfs[0].union(count_dfs[1])) == [(1, 1), (1, 2)]


def test_lookup_prunes_daily_partitions(spark, store):
    store.append(
        POSITIONS,
        make_positions_df(
            spark, *(update(1, day * SECONDS_PER_DAY, day) for day in range(3))
        ),
    )
    matched_df = store.lookup(
        POSITIONS, make_positions_df(spark, update(1, SECONDS_PER_DAY, None))
    )
    assert collect_sorted_rows(matched_df) == [update(1, SECONDS_PER_DAY, 1)]
    assert {Path(file).parents[1].name for file in matched_df.inputFiles()} == {
        "event_day=2024-05-02"
    }


def test_read_recent_events_prunes_daily_partitions(spark, store):
    midnight = 11 * 3600
    store.append(
        POSITIONS,
        make_positions_df(
            spark,
            *(
                update(1, midnight + offset, 1)
                for offset in (-SECONDS_PER_DAY - 5, -5, 5, SECONDS_PER_DAY)
            ),
        ),
    )
    events_df = read_recent_events(store, at(midnight + 10))
    assert collect_sorted_rows(events_df, "date") == [
        (at(midnight - 5),),
        (at(midnight + 5),),
    ]
    assert len({Path(file).parent for file in events_df.inputFiles()}) == 2


def test_failed_write_leaves_no_visible_rows(spark, store):
    failing_df = make_positions_df(
        spark, update(1, 0, 1), update(2, SECONDS_PER_DAY, 0)
    ).withColumn("position", F.expr("int(1 / position)"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.append(POSITIONS, failing_df)
    assert store.read(POSITIONS).count() == 0


def test_orphan_files_from_killed_write_are_never_committed(spark, store):
    store.append(POSITIONS, make_positions_df(spark, update(1, 0, 1)))
    table_path = Path(store.path(POSITIONS))
    part_file = next(table_path.glob("*/*/part-*"))
    orphan_dir = (
        table_path
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / part_file.parent.relative_to(table_path)
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(part_file, orphan_dir / "part-00000-abandoned.parquet")
    assert store.scan(POSITIONS).count() == 1
    store.append(POSITIONS, make_positions_df(spark, update(2, 0, 1)))
    assert collect_sorted_rows(store.scan(POSITIONS), "driver_number") == [(1,), (2,)]


@pytest.mark.parametrize(
    "table", [POSITIONS, DRIVERS, BEST_LAPS], ids=lambda table: table.name
)
def test_partial_commit_is_invisible_and_retry_completes_it(spark, store, table):
    def make_drivers_df(*driver_numbers):
        return create_df(
            spark,
            table.ddl,
            [
                {"session_key": 1, "driver_number": n, "date": at(n * SECONDS_PER_DAY)}
                for n in driver_numbers
            ],
        )

    store.insert_new(table, make_drivers_df(1))
    with killed_while_committing(store.path(table)):
        store.insert_new(table, make_drivers_df(1, 2, 3))
    assert collect_sorted_rows(store.scan(table), "driver_number") == [(1,)]
    store.insert_new(table, make_drivers_df(1, 2, 3))
    assert collect_sorted_rows(store.scan(table), "driver_number") == [(1,), (2,), (3,)]


def test_interrupted_partition_rewrite_preserves_previous_data(spark, tmp_path):
    daily_table = DailyTable(spark, POSITIONS, str(tmp_path / "days"))
    daily_table.rewrite(
        make_positions_df(spark, update(1, 0, 1), update(1, SECONDS_PER_DAY, 1))
    )
    replacement_df = make_positions_df(
        spark, update(1, 0, 2), update(1, SECONDS_PER_DAY, 2)
    )
    with killed_while_committing(daily_table.path):
        daily_table.rewrite(replacement_df)
    assert collect_sorted_rows(daily_table.read(), "position") == [(1,), (1,)]
    daily_table.rewrite(replacement_df)
    assert collect_sorted_rows(daily_table.read(), "position") == [(2,), (2,)]


def test_read_scans_at_most_max_revisions_after_repeated_upserts(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_REVISIONS", 3)
    for i in range(9):
        point_df = create_df(
            spark, CIRCUIT_POINTS.ddl, [{"circuit_key": min(i, 2), "point_order": i}]
        )
        store.upsert(
            CIRCUIT_POINTS,
            point_df,
            create_df(spark, "circuit_key bigint", [(1,)]) if i == 2 else None,
        )
        assert (
            len({Path(file).parent for file in store.read(CIRCUIT_POINTS).inputFiles()})
            <= 3
        )
    assert collect_sorted_rows(
        store.read(CIRCUIT_POINTS), "circuit_key", "point_order"
    ) == [(0, 0), (2, 8)]


def test_upsert_replaces_all_points_of_matching_circuit_only(spark, store):
    def make_outline(circuit_key, num_points, x):
        return [
            {"circuit_key": circuit_key, "point_order": n, "x": x}
            for n in range(num_points)
        ]

    store.upsert(
        CIRCUIT_POINTS,
        create_df(
            spark, CIRCUIT_POINTS.ddl, make_outline(1, 3, 1.0) + make_outline(2, 1, 1.0)
        ),
    )
    store.upsert(
        CIRCUIT_POINTS, create_df(spark, CIRCUIT_POINTS.ddl, make_outline(1, 2, 9.0))
    )
    stored_rows = collect_sorted_rows(
        store.read(CIRCUIT_POINTS), "circuit_key", "point_order", "x"
    )
    assert stored_rows == [(1, 0, 9.0), (1, 1, 9.0), (2, 0, 1.0)]
    with pytest.raises(ValueError, match="does not take upserts"):
        store.upsert(POSITIONS, make_positions_df(spark))


def test_rewrite_overwrites_only_affected_partition_and_sorts_rows(spark, tmp_path):
    daily_table = DailyTable(spark, POSITIONS, str(tmp_path / "days"))
    daily_table.rewrite(
        make_positions_df(spark, update(1, 0, 1), update(1, SECONDS_PER_DAY, 1))
    )
    replacement_rows = [
        update(2, 1, 2),
        update(1, 9, 2),
        update(1, 5, 2),
        update(1, 5, 2),
    ]
    for _ in range(2):
        daily_table.rewrite(make_positions_df(spark, *replacement_rows))
    assert collect_sorted_rows(daily_table.read(), "event_day", "position") == [
        (date(2024, 5, 1), 2)
    ] * 3 + [(date(2024, 5, 2), 1)]
    partition_data = pq.read_table(
        tmp_path / "days" / "event_day=2024-05-01" / "revision=3"
    )
    assert partition_data["date"].cast(pa.timestamp("us", "UTC")).to_pylist() == [
        at(5),
        at(9),
        at(1),
    ]


def test_bootstrap_is_idempotent_and_registers_tables(spark, store, tmp_path):
    rows = [
        dict(zip(POSITIONS.columns, update(1, seconds, 1)))
        for seconds in (0, 0, SECONDS_PER_DAY)
    ]
    exports = Exports(spark, write_exports(tmp_path / "exports", positions=rows))
    initial_report = collect_sorted_rows(bootstrap(store, exports, "racing"))
    assert ("positions", 3, 2, at(0), at(SECONDS_PER_DAY), 0) in initial_report
    assert collect_sorted_rows(bootstrap(store, exports, "racing")) == initial_report
    assert all(
        spark.catalog.tableExists(f"racing_{table.namespace}.{table.name}")
        for table in STORE_TABLES
    )
    properties = dict(spark.sql("SHOW TBLPROPERTIES racing_raw.laps").collect())
    assert properties["primary_key"] == "session_key,driver_number,lap_number"

    for lap_number in (3, 4):
        best_lap = {"session_key": 1, "driver_number": 1, "lap_number": lap_number}
        store.upsert(BEST_LAPS, create_df(spark, BEST_LAPS.ddl, [best_lap]))
    store.append(POSITIONS, make_positions_df(spark, update(2, 0, 1)))
    register_tables(store, "racing")
    assert collect_sorted_rows(
        spark.table("racing_marts.best_laps_current"), "lap_number"
    ) == [(4,)]

    positions_path = Path(store.path(POSITIONS))
    assert (
        collect_sorted_rows(bootstrap(store, exports, "racing", drop_first=True))
        == initial_report
    )
    assert (
        spark.table("racing_raw.positions").count()
        == Store(spark, store.root).read(POSITIONS).count()
        == 2
    )
    assert list(positions_path.glob("*/*/part-*"))


def test_bootstrap_rejects_export_with_missing_column(spark, store, tmp_path):
    folder = write_exports(tmp_path / "exports")
    pq.write_table(
        pq.read_table(f"{folder}/pit.parquet").drop_columns("lap_number"),
        f"{folder}/pit.parquet",
    )
    with pytest.raises(ValueError, match="lap_number"):
        bootstrap(store, Exports(spark, folder))
    assert not Path(store.root).exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
