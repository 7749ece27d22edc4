from gaugespark import read_table
from gaugespark.cli import main
from gaugespark.plans.index import discover_plans
from gaugespark.streaming.series import PointStatus
from tests.comparison import assert_same_table, run_reference_query


def test_list_describes_every_plan(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_plans()) and all(
        line.endswith(".") for line in lines
    )


def test_run_writes_parquet(spark, awkward_dir, tmp_path):
    main(["run", "site_external_ids", awkward_dir, "--output", f"{tmp_path}/ids"])
    assert ("70105", 1, "numeric") in map(
        tuple, spark.read.parquet(f"{tmp_path}/ids").collect()
    )


def test_read_writes_wide_csv(spark, awkward_dir, tmp_path):
    read_args = [
        "--mtypes",
        "Wind Speed",
        "--sites",
        "007",
        "--resample-code",
        "A",
        "--val-round",
        "1",
        "--wide",
    ]
    main(
        [
            "read",
            awkward_dir,
            *read_args,
            "--output",
            f"{tmp_path}/wind",
            "--format",
            "csv",
        ]
    )
    (csv_path,) = tmp_path.glob("wind/*.csv")
    assert (
        csv_path.read_text() == "ts,007__wind speed\n2023-01-01 00:00:00.000000,5.0\n"
    )


def test_catalog_and_sql_print_rows(spark, awkward_dir, capsys):
    main(["catalog", awkward_dir, "--sites", "X8"])
    main(["sql", awkward_dir, "SELECT name FROM sites WHERE site_id = 8"])
    stdout = capsys.readouterr().out
    assert "battery voltage" in stdout and "Repeater" in stdout


def test_archive_and_weather_write_output_directories(
    spark, awkward_dir, tmp_path, capsys
):
    main(["archive", awkward_dir, f"{tmp_path}/archive", "--before", "2022-11-30"])
    assert capsys.readouterr().out == "archived 1899-12\n"
    main(["weather", awkward_dir, f"{tmp_path}/export", "--stations", "2"])
    assert {path.name for path in (tmp_path / "export").iterdir()} == {
        "weather",
        "evapotranspiration",
    }


def test_follow_processes_all_available_input_files(
    spark, awkward_dir, awkward_telemetry, tmp_path
):
    awkward_telemetry.samples.repartition(2).write.parquet(f"{tmp_path}/inbox")
    main(
        [
            "follow",
            "point_status",
            awkward_dir,
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            "--max-files",
            "1",
        ]
    )
    status = PointStatus(spark, f"{tmp_path}/job").result()
    assert_same_table(status, run_reference_query("stream_point_status", awkward_dir))


def test_store_round_trips_samples_loaded_by_date_range(
    spark, awkward_dir, tmp_path, capsys
):
    for store_args in (
        ["--to-date", "2023-07-02"],
        ["--from-date", "2023-07-01", "--shards", "2"],
    ):
        main(["store", awkward_dir, f"{tmp_path}/store", *store_args])
    assert capsys.readouterr().out == "stored as version 1\nstored as version 2\n"
    for command, query_name in (
        ("catalog", "series_catalog"),
        ("read", "read_series_daily"),
    ):
        main(
            [
                command,
                awkward_dir,
                "--store",
                f"{tmp_path}/store",
                "--output",
                f"{tmp_path}/{command}",
            ]
        )
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{command}"),
            run_reference_query(query_name, awkward_dir),
        )


def test_batch_reads_from_store_summary_tiers(spark, awkward_dir, tmp_path, capsys):
    store_dir, tiers_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("store", "tiers", "rows")
    )
    main(["store", awkward_dir, store_dir])
    main(["summarise", awkward_dir, tiers_dir, "--store", store_dir])
    assert capsys.readouterr().out.endswith("summarised version 1\n")
    requests_path = f"{awkward_dir}/read_requests.parquet"
    main(
        [
            "batch",
            awkward_dir,
            requests_path,
            "--store",
            store_dir,
            "--tiers",
            tiers_dir,
            "--output",
            output_dir,
        ]
    )
    assert_same_table(
        spark.read.parquet(output_dir),
        run_reference_query("read_series_batch", awkward_dir),
    )
