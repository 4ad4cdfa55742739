"""End-to-end CLI tests, from feed ingestion to reporting."""

import pytest

from cambist.cli import main
from cambist.session import setting
from cambist.sources.database import JDBC_URL_KEY, embedded_database
from tests import rows
from tests.rows import euros, collect_sorted_rows


@pytest.fixture
def run(spark, root, tmp_path):
    rows.orders(spark).write.parquet(str(tmp_path / "orders"))
    rows.make_feed_df(spark).write.parquet(str(tmp_path / "feed"))

    def run_command(command):
        return main([*command.format(folder=tmp_path).split(), "--root", root.path])

    return run_command


def test_runs_pipeline_steps_individually(spark, root, tmp_path, run, capsys):
    assert run("attach-orders --orders {folder}/orders") == 0
    assert run("history --feed {folder}/feed") == run("prepare") == run("load") == 0
    assert euros(root.orders.read()) == rows.SAME_DAY_EUROS
    assert run("compact") == run("expire") == run("trend --currency JPY") == 0
    assert "150.000000" in capsys.readouterr().out
    assert run("revenue --by month --output {folder}/report") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("2023-04-01", 1730),
        ("2023-05-01", 5),
    ]


def test_bootstrap_then_daily_refresh(root, run):
    assert (
        run(
            "bootstrap --feed {folder}/feed --orders {folder}/orders --run-date 2023-05-02 --as-of"
        )
        == 0
    )
    assert run("refresh --feed {folder}/feed --run-date 2023-05-03 --as-of") == 0
    assert euros(root.orders.read()) == rows.AS_OF_EUROS
    assert root.raw.labels() == ["20230501", "20230502"]


def test_extracts_from_and_loads_to_database(spark, root, run, capsys):
    with embedded_database(spark) as database, setting(
        spark, JDBC_URL_KEY, database.url
    ):
        database.execute(
            """CREATE TABLE exchange_rates ("date" DATE, currency_code CHAR(3), rate_to_eur DECIMAL(20,10))""",
            """CREATE TABLE orders (id INT PRIMARY KEY, order_date DATE, currency_code VARCHAR(9),
                                    revenue DECIMAL(12,2), order_status VARCHAR(9))""",
            "INSERT INTO orders VALUES (1, '2023-04-27', 'USD', 110, 'closed'), (2, '2023-04-28', 'USD ', 5, NULL)",
        )
        assert (
            run("extract-orders --key id")
            == run("history --feed {folder}/feed --run-date 2023-06-02")
            == 0
        )
        assert run("prepare --label 20230601") == 0
        assert run('load-database --label 20230601 --key id --date-column "date"') == 0
        assert "1 orders changed" in capsys.readouterr().out
        assert collect_sorted_rows(
            database.read("orders", "id"), "id", "order_revenue_eur"
        ) == [(1, 100), (2, None)]


def test_catch_up_merge_changes_and_restore(spark, root, tmp_path, run):
    spark.sql("SELECT DATE '2023-05-01' AS holiday_date").write.parquet(
        str(tmp_path / "holidays")
    )
    rows.changes(spark, [(1, 10, "delete", "2023-06-01")]).write.parquet(
        str(tmp_path / "changes")
    )
    feed_args = "--feed {folder}/feed --run-date 2023-05-03"
    assert (
        run("attach-orders --orders {folder}/orders")
        == run(f"download {feed_args}")
        == 0
    )
    assert (
        run(
            f"catch-up {feed_args} --first-day 2023-04-27 --holidays {{folder}}/holidays"
        )
        == 0
    )
    assert run("load-new") == run("merge-changes --changes {folder}/changes") == 0
    assert euros(root.orders.read()) == {
        order_id: amount
        for order_id, amount in rows.SAME_DAY_EUROS.items()
        if order_id != 10
    }
    assert run("restore --bad-label 20230428") == 0
    assert collect_sorted_rows(root.rates.read(), "rate_date") == [("2023-04-27",)]


def test_failure_prints_error_and_returns_nonzero_exit_code(run, capsys):
    assert run("prepare --label 20230101") == 1
    assert "no load 20230101" in capsys.readouterr().err


def test_runs_query_by_name(spark, data_dirs, capsys):
    assert main(["query", "order_date_bounds", "--data", data_dirs["awkward"]]) == 0
    assert "2023-02-24" in capsys.readouterr().out
