import csv
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tablewright.plans.company import create_staff_table
from tablewright.plans.fares import fare_csv_to_table
from tablewright.plans.imports import load_unknown_csv, stack_matrix_files
from tablewright.runtime import scratch_path, unique_name
from tablewright.sources import catalog, files
from tablewright.sources.delimited import read_csv, write_csv
from tablewright.sources.matrices import read_matrix
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.odd_tables import NAMES

TEXT = (
    st.none()
    | st.text(st.sampled_from(list('a ,"\\\n\r\t#é😀')), max_size=6)
    | st.sampled_from(NAMES)
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(TEXT, st.none() | st.floats(), TEXT), min_size=60, max_size=120)
)
def test_csv_round_trip_preserves_non_missing_values(spark, records):
    records = [*records, (None, None, None)]
    written_df = write_csv(
        spark.createDataFrame(records, "a string, b double, c string"),
        scratch_path(spark, "csv"),
    )
    assert_same_rows(
        written_df.collect(),
        [
            (a or None, None if b is None or math.isnan(b) else b, c or None)
            for a, b, c in records
        ],
    )


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    records = [(1,), (None,), (3,)]
    assert_same_rows(
        write_csv(
            spark.createDataFrame(records, "a int"), str(tmp_path / "out")
        ).collect(),
        records,
    )


def test_csv_is_never_overwritten(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("precious")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "precious"


def test_read_csv_matches_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_bytes(b"Extra,AGE\r\nx,3.0\r\ny,NA\r\n")
    (tmp_path / "2.csv").write_bytes(b"Extra,AGE\r\n" + b"z,5\r\n" * 40)
    df = read_csv(
        spark,
        str(tmp_path),
        {"row_id": "bigint", "age": "int"},
        position_column="row_id",
    )
    assert df.dtypes == [("row_id", "bigint"), ("Extra", "string"), ("age", "int")]
    assert sorted(df.collect())[:3] == [(0, "x", 3), (1, "y", None), (2, "z", 5)]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, str(tmp_path), {"fare": "double"})


def test_integers_parse_without_precision_loss_in_any_notation(spark, tmp_path):
    (tmp_path / "n.csv").write_text(
        f"n\n{2**63 - 1}.0\n-7.\n +8 \n3.000000000000000000e+00\n1e+16\nNaN\n"
    )
    rows = read_csv(spark, str(tmp_path), {"n": "bigint"}).collect()
    assert [row.n for row in rows] == [2**63 - 1, -7, 8, 3, 10**16, None]


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("old,a", "no int"),
        ("1.5,a", "no int"),
        ("4000000000,a", "no int"),
        ("1,a,surplus", "MALFORMED|FAILED_READ_FILE"),
        ('1,"two\nlines",surplus', "MALFORMED"),
        ('1,"open\n2,b', "never closed"),
    ],
)
def test_malformed_csv_raises_instead_of_returning_null(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.csv").write_text(f"n,text\n{content}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), {"n": "int"}).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, line_end):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*'a",\n\né ', "\r\n"], k=rng.randrange(1, 30)))
        for _ in range(600)
    ]
    texts[300] = "longer than\nseveral splits" * 300
    with (tmp_path / "one.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "text"), *enumerate(texts), ()]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = read_csv(session, str(tmp_path), {"n": "int"})
    assert sorted(df.collect()) == list(enumerate(texts))
    assert df.select(spark_partition_id()).distinct().count() > 10
    assert (
        read_csv(session, str(tmp_path), {"n": "int"}, position_column="place")
        .filter("place != n")
        .isEmpty()
    )

    (tmp_path / "other.csv").write_text("text,n\n5,5\n")
    with pytest.raises(Exception, match="header differs"):
        read_csv(spark, str(tmp_path), {}).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    lines = [
        "id,late,word,none,huge,padded",
        *[f"{2**53 + 1}.0,1,1,,1,1"] * 3000,
        '2,1e-3,1d,"",-inf, 1',
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    loaded_df = load_unknown_csv(
        spark, str(tmp_path / "in.csv"), unique_name("loaded")
    ).distinct()
    types = "bigint,double,string,double,double,string"
    expected = [
        (2**53 + 1, 1.0, "1", None, 1.0, "1", types),
        (2, 0.001, "1d", None, -math.inf, " 1", types),
    ]
    assert_same_rows(loaded_df.collect(), expected)


def test_matrices_stack_by_position_ignoring_index_column(spark, tmp_path):
    contents = {
        "b.csv": "k,x,y\n0.5,1,2\n0.5,1\n0.5,3,inf\n7,1,2\n",
        "a.csv": "c0,y,x\n,5,6\n1,2,3,4\n",
        "c.csv": "k,x\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    paths = [str(tmp_path / name) for name in contents]
    stacked_df = stack_matrix_files(spark, paths[:2], str(tmp_path / "out"))
    assert sorted(stacked_df.collect()) == [
        (0, 0, [1, 2]),
        (3, 0, [1, 2]),
        (4, 1, [5, 6]),
    ]
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "out/rejected")).collect()
    ) == [1, 2, 5]
    assert sorted(read_matrix(spark, paths[0]).accepted.collect()) == [
        (0, 0, [1, 2]),
        (3, 3, [1, 2]),
    ]
    with pytest.raises(ValueError, match="number of columns"):
        stack_matrix_files(spark, paths, str(tmp_path / "other"))


def test_rejected_matrix_rows_count_toward_row_positions(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        f",a,b\n{2**53 + 1},0.5,2\n7,NaN,1\n9,,1\n-3,1,1\n8,x,1\n"
    )
    matrix = read_matrix(spark, str(tmp_path))
    assert sorted(matrix.accepted.collect()) == [
        (-3, 0, [1.0, 1.0]),
        (2**53 + 1, 4, [0.5, 2.0]),
    ]
    assert sorted(row.row_id for row in matrix.rejected.collect()) == [7, 8, 9]


def test_csv_table_round_trip_with_inferred_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text('Ticket,Fare,Seats\n"A,1",7.5,2\nB,,3\n')
    table = unique_name("tickets")
    table_df = catalog.csv_to_table(spark, str(tmp_path / "in.csv"), table)
    assert table_df.dtypes == [
        ("Ticket", "string"),
        ("Fare", "double"),
        ("Seats", "bigint"),
    ]
    assert_same_rows(
        catalog.table_to_csv(spark, table, str(tmp_path / "out")).collect(),
        [("A,1", 7.5, 2), ("B", None, 3)],
    )


def test_creating_existing_table_fails_without_modifying_it(spark):
    table = unique_name("staff")
    records = [("", None, 5, "F")] * 2
    create_staff_table(
        spark.createDataFrame(records, "w string, x string, y int, z string"), table
    )
    with pytest.raises(AnalysisException, match="already exists"):
        create_staff_table(spark.table(table), table)
    assert spark.table(table).columns == ["employee", "department", "salary", "gender"]
    assert spark.table(table).collect() == records


def test_every_fare_line_is_loaded_quarantined_or_skipped(spark, odd_dir, tmp_path):
    lines = load_table(spark, odd_dir, "fare_lines")
    table = unique_name("fares")
    loaded = fare_csv_to_table(spark, odd_dir, table, str(tmp_path)).collect()
    malformed = spark.read.parquet(str(tmp_path / "malformed")).collect()
    skipped = [row for row in lines.collect() if row.line in (None, "", "Ticket,Fare")]
    assert loaded and malformed and skipped
    assert sorted(row.line_no for row in loaded + malformed + skipped) == sorted(
        row.line_no for row in lines.collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        fare_csv_to_table(spark, odd_dir, table, str(tmp_path / "again"))


def test_failed_atomic_write_leaves_no_visible_output(spark, tmp_path):
    def write_then_fail(path):
        files.write_bytes(spark, path, b"half")
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        files.write_atomically(spark, str(tmp_path), "entry", write_then_fail)
    assert files.list_names(spark, str(tmp_path)) == []
    files.write_atomically(
        spark,
        str(tmp_path),
        "entry",
        lambda path: files.write_bytes(spark, path, b"whole"),
    )
    assert (tmp_path / "entry").read_bytes() == b"whole"
    with pytest.raises(FileExistsError):
        files.write_atomically(spark, str(tmp_path), "entry", write_then_fail)
