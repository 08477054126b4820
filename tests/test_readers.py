"""Test reading CSV exports and tables of raw lines. All file contents, including malformed ones, are synthetic."""

import gzip
import random

import pytest

from tests.support import RawRows, customer, create_df, values
from tillhouse.operators.versions import latest
from tillhouse.sources.catalog import CUSTOMERS, SELLERS
from tillhouse.sources.csv_exports import CsvExports, source_volumes
from tillhouse.sources.file_lines import parse_file_lines
from tillhouse.sources.raw import ABSENT_COLUMN


@pytest.fixture
def exports(spark, tmp_path):
    return CsvExports(spark, str(tmp_path))


def write_file(base_dir, relative_path: str, content: str | bytes) -> None:
    path = base_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def test_csv_round_trip_preserves_arbitrary_text(spark, exports):
    rng = random.Random(3)
    alphabet = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        "\ufeff",
        "\xa0",
        "👍",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    raw = RawRows(
        spark,
        customers=[
            customer(text, state=text[::-1]) for text in [*texts, "x" * 100_000]
        ],
    )
    exports.deliver(raw.delivered(CUSTOMERS), CUSTOMERS, "first")
    assert values(exports.rows(CUSTOMERS)) == values(raw.rows(CUSTOMERS))


@pytest.mark.parametrize("multi_line", [True, False])
def test_columns_are_resolved_by_name_in_every_batch(spark, tmp_path, multi_line):
    write_file(
        tmp_path,
        "sellers/a [1].csv",
        "\ufeffseller_state,note,seller_id\r\nSP,x, s1\r\nNA,y,s2\r\n",
    )
    write_file(
        tmp_path,
        "sellers/b.csv.gz",
        gzip.compress(b'\n"seller_id",seller_state,seller_city\ns3,RJ\n'),
    )
    write_file(
        tmp_path, "sellers/c.csv", "seller_id,SELLER_STATE,seller_id,\ns4,MG,other,\n"
    )
    write_file(tmp_path, "sellers/d.csv", "")
    df = CsvExports(spark, str(tmp_path), multi_line=multi_line).read("sellers")
    assert values(
        df, "batch_no", "seller_id", "seller_state", "seller_city", ABSENT_COLUMN
    ) == [
        (1, " s1", "SP", None, None),
        (1, "s2", None, None, None),
        (2, "s3", "RJ", None, None),
        (3, "s4", None, None, "seller_state"),
    ]


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    write_file(tmp_path, "registry.csv", "seller_id,seller_state\nb,SP\na,SP\nc,SP\n")
    df = CsvExports(spark, str(tmp_path), {"sellers": "registry.csv"}).rows(SELLERS)
    assert values(df, "row_id", "seller_id") == [(1, "b"), (2, "a"), (3, "c")]


@pytest.mark.parametrize("larger", ["part-0", "part-1"])
def test_last_part_file_takes_precedence_regardless_of_size(exports, tmp_path, larger):
    for name in ("part-0", "part-1"):
        padding = "other,x,SP\n" * 50 * (name == larger)
        write_file(
            tmp_path,
            f"sellers/é 100%/{name}.csv",
            f"seller_id,seller_city,seller_state\n{padding}s1,{name},SP\n",
        )
    assert values(
        latest(exports.rows(SELLERS), "seller_id"), "seller_city", "batch_no"
    ) == [("part-1", 1), ("x", 1)]


def test_batches_with_same_header_share_one_scan(exports, tmp_path):
    for batch_no in range(1, 61):
        write_file(
            tmp_path,
            f"sellers/{batch_no:02d}.csv",
            f"seller_id,seller_state\n{batch_no},SP\n",
        )
    df = exports.rows(SELLERS)
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert values(df, "batch_no", "row_id", "seller_id") == [
        (n, 1, str(n)) for n in range(1, 61)
    ]


def test_part_files_in_a_batch_must_have_same_header(exports, tmp_path):
    write_file(tmp_path, "sellers/monday/part-0.csv", "seller_id,seller_state\ns1,SP\n")
    write_file(tmp_path, "sellers/monday/part-1.csv", "seller_state,seller_id\nRJ,s2\n")
    with pytest.raises(Exception, match="part-1.csv"):
        exports.rows(SELLERS).collect()


def test_unknown_sources_and_missing_files_raise_errors(exports):
    with pytest.raises(ValueError, match="Unknown source 'shops'"):
        exports.read("shops")
    with pytest.raises(FileNotFoundError, match="orders"):
        exports.read("orders")


def test_source_volumes_skips_missing_sources_with_warning(exports, tmp_path, caplog):
    write_file(
        tmp_path, "sellers.csv", 'seller_id,seller_city,seller_state\ns1,"a\n👍",NULL\n'
    )
    assert values(source_volumes(exports)) == [("sellers", 1, 2, 5)]
    assert "Skipping reviews" in caplog.text


def test_line_with_malformed_quotes_yields_one_row_without_affecting_others(spark):
    lines = [
        "customer_id,customer_city",
        'c1,"never closed',
        'c2,"a""b"x',
        'c3,"' + '""' * 50_000 + '"',
    ]
    lines_df = create_df(spark, "row_id long, line_text string", enumerate(lines))
    parsed_df = parse_file_lines(
        lines_df.selectExpr("*", "'shop.csv' AS file_name"), CUSTOMERS
    )
    cities = dict(values(parsed_df, "customer_id", "customer_city"))
    assert list(cities) == ["c1", "c2", "c3"]
    assert cities["c3"] == '"' * 50_000
