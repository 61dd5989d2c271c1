import datetime as dt

import pytest
from pyspark.sql import Row

from arrears.sources import scan_allocations, scan_receipts, scan_schedule
from arrears.sources.files import read_allocations_csv


def test_schedule_names_are_lower_case_and_gaps_are_typed_nulls(spark):
    df = spark.createDataFrame([(1, "10", 5)], "id long, Stage_name string, GSTper long")
    out = scan_schedule(df)
    assert out.columns[:3] == ["id", "percent", "gstper"]
    row = out.first()
    assert row.stage_name == "10" and row.gstper == 5 and row.due_date is None
    assert dict(out.dtypes)["invoice_on"] == "date"


def test_receipts_accept_either_spelling(spark):
    wrong = spark.createDataFrame([(1, dt.date(2024, 1, 1), "TDS")], "id long, recieved_date date, customer_receipt_tpye string")
    right = spark.createDataFrame([(1, dt.date(2024, 1, 1), "TDS")], "id long, received_date date, customer_receipt_type string")
    for df in (wrong, right):
        r = scan_receipts(df).first()
        assert (r.received_date, r.customer_receipt_type) == (dt.date(2024, 1, 1), "TDS")


def test_receipts_with_both_spellings_fail(spark):
    df = spark.createDataFrame([(1, None, None)], "id long, recieved_date date, received_date date")
    with pytest.raises(ValueError):
        scan_receipts(df)


def test_null_id_fails_the_job(spark):
    df = spark.createDataFrame([(None, "Invoice")], "id long, against string")
    with pytest.raises(Exception, match="NULL"):
        scan_allocations(df).collect()


def test_value_that_cannot_take_its_type_fails(spark):
    df = spark.createDataFrame([("1", "abc")], "id string, amount string")
    with pytest.raises(Exception, match="amount"):
        scan_allocations(df).collect()


def test_text_keeps_case_spaces_and_unicode(spark):
    df = spark.createDataFrame([(1, " On Agreement – II² ")], "id long, Stage_name string")
    assert scan_schedule(df).first().stage_name == " On Agreement – II² "


def _dump(tmp_path, lines):
    # A made-up allocation dump in the source system's export form.
    p = tmp_path / "dump.csv"
    p.write_bytes(("\r\n".join(lines) + "\r\n").encode())
    return str(p)


def test_csv_dump_loads_with_declared_schema(spark, tmp_path):
    path = _dump(
        tmp_path,
        [
            "id,against,amount,object_id,content_type_id,receipt_id",
            "3,Invoice,3683803,20,93,7",
            "1,Advance,100000,NULL,NULL,8",
            "2,INVOICE ,5,21,93,NULL",
        ],
    )
    rows = sorted(read_allocations_csv(spark, path).collect())
    assert rows == [
        Row(id=1, against="Advance", amount=100000, object_id=None, content_type_id=None, receipt_id=8),
        Row(id=2, against="INVOICE ", amount=5, object_id=21, content_type_id=93, receipt_id=None),
        Row(id=3, against="Invoice", amount=3683803, object_id=20, content_type_id=93, receipt_id=7),
    ]


@pytest.mark.parametrize("bad", ["4,Invoice,5,21,93", "4,Invoice,five,21,93,7"])
def test_csv_malformed_line_fails(spark, tmp_path, bad):
    path = _dump(tmp_path, ["id,against,amount,object_id,content_type_id,receipt_id", "3,Invoice,1,20,93,7", bad])
    with pytest.raises(Exception):
        read_allocations_csv(spark, path).collect()


@pytest.mark.parametrize("value", ["12.5D", "12.75BD", "TIMESTAMP '2024-01-01 10:00:00'"])
def test_a_value_that_would_lose_a_part_fails(spark, value):
    column = "due_date" if "TIME" in value else "total_amount"
    with pytest.raises(Exception, match="cannot read as"):
        scan_schedule(spark.sql(f"SELECT 1L AS id, {value} AS {column}")).collect()


def test_a_whole_number_in_another_type_loads(spark):
    assert scan_schedule(spark.sql("SELECT 1 AS id, 12.0D AS total_amount, '7' AS amount")).first()["total_amount"] == 12


@pytest.mark.parametrize("line", ["1,Invoice,x,2,93,3", "1,Invoice,5,2,93"])
def test_a_malformed_dump_fails_whatever_is_read(spark, tmp_path, line):
    path = tmp_path / "dump.csv"
    path.write_text("id,against,amount,object_id,content_type_id,receipt_id\r\n" + line + "\r\n")
    for read in (lambda d: d.count(), lambda d: d.select("id").collect()):
        with pytest.raises(Exception):
            read(read_allocations_csv(spark, str(path)))


def test_a_dump_value_may_start_with_a_quote(spark, tmp_path):
    path = tmp_path / "dump.csv"
    path.write_text('id,against,amount,object_id,content_type_id,receipt_id\r\n1,"Inv,5,2,93,3\r\n')
    assert read_allocations_csv(spark, str(path)).first()["against"] == '"Inv'
