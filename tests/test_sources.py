"""CSV extract reading, stored reports and JSON records."""

import json
import os

import pytest

from ledgerline.plans.cleaning import clean_customers
from ledgerline.sources import stored
from ledgerline.sources.csv import CUSTOMER_EXTRACT_SCHEMA, ORDER_EXTRACT_SCHEMA, read_extract_csv

HEADER = "order_id,customer_id,product,amount,order_date,status,line_no,loaded_at\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reads_text_keeping_whitespace_and_mapping_tokens(spark, scratch):
    path = f"{scratch}/orders.csv"
    write(path, HEADER
          + 'O1,007, padded ,"1,200","2021-7-4",done,1,2021-07-04T10:00:00.123456Z\n'
          + 'O2,NA,"line\nbreak","say ""hi""",,N/A,2,2021-07-05T00:00:00Z\n'
          + 'O3,,\ttab,,n/a,,3,2021-07-06T00:00:00Z\n')
    rows = {r.line_no: r for r in read_extract_csv(spark, path).collect()}
    assert rows[1].customer_id == "007" and rows[1].product == " padded "
    assert rows[1].amount == "1,200"
    assert rows[2].customer_id is None and rows[2].product == "line\nbreak"
    assert rows[2].amount == 'say "hi"' and rows[2].status is None
    assert rows[3].customer_id is None and rows[3].product == "\ttab"
    assert rows[3].order_date is None
    assert str(rows[1].loaded_at).startswith("2021-07-04 10:00:00.123456")


def test_absent_empty_and_headerless_files_fail(spark, scratch):
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        read_extract_csv(spark, f"{scratch}/missing.csv")
    write(f"{scratch}/empty.csv", "")
    with pytest.raises(ValueError, match="empty.csv"):
        read_extract_csv(spark, f"{scratch}/empty.csv")
    write(f"{scratch}/nohdr.csv", "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z\n")
    with pytest.raises(Exception):
        read_extract_csv(spark, f"{scratch}/nohdr.csv").collect()


def test_rows_with_extra_fields_are_rejected(spark, scratch):
    write(f"{scratch}/long.csv", HEADER + "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z,extra\n")
    with pytest.raises(Exception):
        read_extract_csv(spark, f"{scratch}/long.csv").collect()


def test_short_rows_are_filled_with_nulls(spark, scratch):
    write(f"{scratch}/short.csv", HEADER + 'O1,C1,"a,\nb"\nO2,C2,p,1,2021-7-4,done,2,2021-07-04T00:00:00Z\n')
    rows = {r.order_id: r for r in read_extract_csv(spark, f"{scratch}/short.csv").collect()}
    assert rows["O1"].product == "a,\nb" and rows["O1"].amount is None and rows["O1"].line_no is None
    assert rows["O2"].line_no == 2
    write(f"{scratch}/long.csv", HEADER + "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z,,,extra\n")
    with pytest.raises(Exception, match="more fields"):
        read_extract_csv(spark, f"{scratch}/long.csv").collect()


def test_rows_without_numbers_keep_file_order(spark, scratch):
    names = "customer_id,name,email,region,signup_date\n"
    # the later file is the larger one, and both give C1 the same date
    write(f"{scratch}/in/a.csv", names + "C1,first,,,2024-1-1\nC1,second,,,2024-1-1\n")
    write(f"{scratch}/in/b.csv", names + "".join(f"C1,other{i},,,2024-1-1\n" for i in range(50)) + "C1,last,,,2024-1-1\n")
    df = read_extract_csv(spark, f"{scratch}/in", CUSTOMER_EXTRACT_SCHEMA)
    assert [r.name for r in df.orderBy("line_no").collect()][:3] == ["first", "second", "other0"]
    assert [r.name for r in clean_customers(df).collect()] == ["last"]


def test_numbering_rows_leaves_them_in_the_tasks_that_read_them(spark, scratch):
    write(f"{scratch}/in/a.csv", "customer_id,name,email,region,signup_date\nC1,a,,,2024-1-1\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for rows too large to broadcast
    try:
        df = read_extract_csv(spark, f"{scratch}/in", CUSTOMER_EXTRACT_SCHEMA)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_extra_columns_stay_and_rows_can_be_counted(spark, scratch):
    write(f"{scratch}/in/a 1.csv", 'note,customer_id,name,email,region,signup_date,unit.size\n'
          'NA,C1,,,,2024-1-1\n"x, y",C2,b,,,2024-1-1,4 kg\n')
    df = read_extract_csv(spark, f"{scratch}/in", CUSTOMER_EXTRACT_SCHEMA)
    assert df.columns == [*CUSTOMER_EXTRACT_SCHEMA.fieldNames(), "note", "unit.size"]
    assert df.count() == 2
    clean = {r.customer_id: r for r in clean_customers(df).collect()}
    assert clean["C1"].note is None and (clean["C2"].note, clean["C2"]["unit.size"]) == ("x, y", "4 kg")
    write(f"{scratch}/in/b.csv", "")
    with pytest.raises(ValueError, match="b.csv"):
        read_extract_csv(spark, f"{scratch}/in", CUSTOMER_EXTRACT_SCHEMA)
    write(f"{scratch}/short.csv", "customer_id,name\nC1,a\n")
    with pytest.raises(ValueError, match="short.csv lacks column.*email"):
        read_extract_csv(spark, f"{scratch}/short.csv", CUSTOMER_EXTRACT_SCHEMA)


def test_json_records_keep_nulls_and_types(spark, scratch):
    report = spark.createDataFrame(
        [("C1", None, "North", 10.5, True, 1), (None, "Bo", "Unknown", 3.0, False, 2)],
        "customer_id string, name string, region string, total_spend double, churned boolean, "
        "position bigint")
    stored.write_reports({"top_customers": report, "monthly_revenue": report.limit(0),
                          "category_performance": report.limit(0),
                          "regional_analysis": report.limit(0)}, scratch)
    out = stored.report_json_records(spark, scratch, "top_customers").collect()
    assert [r.position for r in out] == [1, 2]
    first = json.loads(out[0].record)
    assert first == {"customer_id": "C1", "name": None, "region": "North",
                     "total_spend": 10.5, "churned": True}
    with pytest.raises(ValueError):
        stored.report_json_records(spark, scratch, "nope")
    with pytest.raises(FileNotFoundError):
        stored.report_json_records(spark, f"{scratch}/elsewhere", "top_customers")


def test_clean_table_round_trips_through_csv(spark, scratch):
    import datetime as dt
    from decimal import Decimal
    df = spark.createDataFrame(
        [("O1", Decimal("12.5"), dt.date(2024, 7, 4), True, " keep "),
         ("O2", None, None, False, "dock 4\nring \"twice\""),
         ("O3", None, None, None, "\ta\r\nb\\\" , "), ("O4", None, None, None, " "), ("O5", None, None, None, "N/A")],
        "order_id string, amount decimal(18,4), order_date date, flag boolean, note string")
    stored.write_csv_table(df, f"{scratch}/clean")
    back = stored.read_csv_table(spark, f"{scratch}/clean", df.schema)
    by_id = lambda t: sorted(map(tuple, t.collect()), key=str)
    assert by_id(back) == by_id(df)
    folder = stored.current_version(spark, f"{scratch}/clean")
    texts = [open(os.path.join(folder, f), encoding="utf-8").read()
             for f in os.listdir(folder) if f.endswith(".csv")]
    assert any("2024-07-04" in t for t in texts)


def test_never_replaces_a_folder_it_did_not_write(spark, scratch):
    write(f"{scratch}/user/notes.txt", "kept")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(FileExistsError):
        stored.write_table(df, f"{scratch}/user")
    assert open(f"{scratch}/user/notes.txt").read() == "kept"
    stored.write_table(df, f"{scratch}/table")
    stored.write_table(df, f"{scratch}/table")  # replacing its own table is fine
    assert stored.read_table(spark, f"{scratch}/table").count() == 1
    files = stored.read_table(spark, f"{scratch}/table").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_a_stopped_write_is_neither_read_nor_in_the_way(spark, scratch):
    one, two = spark.range(1), spark.range(2)
    write(f"{scratch}/table/v00000000/part-0.parquet", "half a file")  # stopped before any version was whole
    with pytest.raises(FileNotFoundError):
        stored.read_table(spark, f"{scratch}/table")
    stored.write_table(one, f"{scratch}/table")
    write(f"{scratch}/table/v00000002/_temporary/part-0.parquet", "half a file")  # stopped while replacing
    assert stored.read_table(spark, f"{scratch}/table").count() == 1
    stored.write_table(two, f"{scratch}/table")
    assert stored.read_table(spark, f"{scratch}/table").count() == 2


def _in_pieces(spark, path, schema, size):
    """Rows of a CSV delivery read by many tasks, each taking ``size`` bytes, and how many tasks there were."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        df = read_extract_csv(spark, path, schema)
        return df.collect(), df.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("size", [70, 500])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_file_is_read_by_many_tasks_with_the_same_rows(spark, scratch, size, line_end):
    # Made-up fields: line breaks, doubled and stray quotes, commas, short rows and a record longer than several pieces.
    odd = ['"a\nb"', '"x ""y""\n\n, ""\n"', 'tall 5" pipe', '"q"z', '""', '" \n"', "é", '"' + "long\nfield, " * 15 + '"', "\tt "]
    for name, shift in (("b", 0), ("a", 5)):
        rows = [",".join([f"C{i}", odd[(i + shift) % len(odd)], odd[i * i % len(odd)], "N/A", f"2024-1-{i % 28 + 1}"][:3 if i % 10 == 9 else 5])
                for i in range(20)]
        write(f"{scratch}/in/{name}.csv", "customer_id,name,email,region,signup_date\n".replace("\n", line_end)
              + "".join(r + line_end + (line_end if i == 7 else "") for i, r in enumerate(rows)))
    whole = read_extract_csv(spark, f"{scratch}/in", CUSTOMER_EXTRACT_SCHEMA).orderBy("line_no").collect()
    pieces, tasks = _in_pieces(spark, f"{scratch}/in", CUSTOMER_EXTRACT_SCHEMA, size)
    assert len(whole) == 40 and tasks > 4
    assert [r[:5] for r in sorted(pieces, key=lambda r: r.line_no)] == [r[:5] for r in whole]
    assert len({r.line_no for r in pieces}) == 40


def test_pieces_of_a_large_file_keep_its_checks(spark, scratch):
    write(f"{scratch}/long.csv", HEADER + "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z\n" * 9
          + "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z,extra\n")
    with pytest.raises(Exception, match="more fields"):
        _in_pieces(spark, f"{scratch}/long.csv", ORDER_EXTRACT_SCHEMA, 50)
    write(f"{scratch}/two/a.csv", HEADER + "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z\n" * 3)
    write(f"{scratch}/two/b.csv", "O1,C1,p,1,2021-7-4,done,1,2021-07-04T00:00:00Z\n" * 3)
    with pytest.raises(Exception, match="b.csv has another header"):
        _in_pieces(spark, f"{scratch}/two", ORDER_EXTRACT_SCHEMA, 50)
