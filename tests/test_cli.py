import pytest

from tillhouse.cli import main

EXPORTS = {
    "customers.csv": "customer_id,customer_unique_id,customer_state\nc1,u1,rj\nc1,u1,sp\n",
    "products.csv": "product_id\np1\n",
    "sellers.csv": "seller_id,seller_city,seller_state\ns1,vila alta,MG\n",
    "orders.csv": "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,delivered,2024-03-05\n",
    "sold.csv": "order_id,order_item_id,product_id,seller_id,price,freight_value\no1,1,p1,s1,19.9,2\n",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands the ``IN`` and ``OUT`` path placeholders and returns (exit code, stdout)."""
    for name, content in EXPORTS.items():
        (tmp_path / name).write_text(content)
    paths = {"IN": str(tmp_path), "OUT": str(tmp_path / "warehouse")}

    def run_cli(*args: str) -> tuple[int, str]:
        return main([paths.get(arg, arg) for arg in args]), capsys.readouterr().out

    return run_cli


def test_load_then_query(run):
    assert run("load", "IN", "OUT", "--file", "items=sold.csv")[0] == 0

    exit_code, report = run("kpis", "OUT")
    assert exit_code == 0
    assert all(text in report for text in ("2024-03", "19.90", "Vila Alta", "SP"))
    assert "Tuesday" in run("report", "OUT", "revenue_by_weekday")[1]
    assert (
        "o1_1"
        in run(
            "sql",
            "OUT",
            "SELECT fact_key FROM fact_orders WHERE purchase_month = 202403",
        )[1]
    )
    assert "sellers" in run("sql", "OUT", "SELECT source_table FROM run_audit")[1]
    assert "c1" in run("check", "IN", "repeated_keys")[1]


def test_incremental_load_parses_day_first_timestamps_and_logs_skipped_rows(
    run, tmp_path, caplog
):
    orders = "order_id,customer_id,order_status,order_purchase_timestamp\no0,c1,delivered,05/03/2024 10:00\n"
    for content in (orders, orders + "o1,c1,delivered,01/04/2024 09:30\n"):
        (tmp_path / "orders.csv").write_text(content)
        assert (
            run(
                "load",
                "IN",
                "OUT",
                "--file",
                "items=sold.csv",
                "--time-format",
                "orders=dd/MM/yyyy HH:mm",
            )[0]
            == 0
        )
    assert "orders: read 2 rows, kept 1, held back 1" in caplog.text
    assert (
        "2024-04-01 09:30:00"
        in run("sql", "OUT", "SELECT order_purchase_timestamp FROM fact_orders")[1]
    )


def test_builtin_query_writes_full_result(run, spark, odd_archive, tmp_path):
    assert run("query", odd_archive, "watermark_history", "--output", "OUT")[0] == 0
    assert spark.read.parquet(str(tmp_path / "warehouse")).count() == 5


def test_missing_inputs_return_nonzero_exit_code(run, caplog):
    assert run("load", "IN", "OUT")[0] == 1
    assert run("kpis", "OUT")[0] == 1
    assert (
        "No CSV file for source 'items'" in caplog.text
        and "No warehouse" in caplog.text
    )
