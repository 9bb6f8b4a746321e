"""Test parallel multiline CSV reads against single-task reads. All malformed data is synthetic."""

import csv
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.runtime import get_partition_count
from tablewright.sources.csv import infer_column_types, read_csv
from tablewright.sources.csv_records import compute_quote_states, split_records
from tests.support import settings

TYPES = {"id": "int", "note": "string", "amount": "double", "last": "string"}


@pytest.fixture
def tiny_ranges(spark):
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "701",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(
        spark, {**partition_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


def to_csv_string(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(
        buffer, lineterminator=line_terminator, quoting=csv.QUOTE_NONNUMERIC
    ).writerows(rows)
    return buffer.getvalue()


@given(
    st.lists(st.lists(st.text('a,"\n\r\\é'), min_size=1, max_size=3), min_size=1),
    st.data(),
)
def test_quote_states_match_parity_from_any_start_line(rows, data):
    lines = to_csv_string(rows).encode().split(b"\n")
    in_quotes = np.cumsum([0, *(line.count(b'"') for line in lines)]) % 2
    start = data.draw(st.integers(0, len(lines) - 1))
    assert list(
        compute_quote_states(pa.array(lines[start:]))[in_quotes[start]]
    ) == list(in_quotes[start + 1 :])


@pytest.mark.usefixtures("tiny_ranges")
@pytest.mark.parametrize(("ending", "encoding"), [("\n", "utf-8"), ("\r\n", "latin-1")])
def test_parallel_read_matches_single_task_read(spark, tmp_path, ending, encoding):
    rng = random.Random(0)
    fragments = ["word ", '"', '""', ",", "\n", "\n\n", "\\", "é", '\n7,"x",1,y\n']
    notes = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(300)]
    notes[100] = "a line without quotes\n" * 150
    rows = [
        (row_id, note, row_id / 4, notes[-row_id]) for row_id, note in enumerate(notes)
    ]
    path = tmp_path / "export.csv"
    path.write_bytes(
        to_csv_string([list(TYPES), *rows], ending)
        .removesuffix(ending)
        .encode(encoding)
    )

    assert get_partition_count(spark.read.text(str(path))) > 20
    actual = sorted(
        read_csv(spark, str(path), TYPES, encoding, multiline=True).collect()
    )
    assert actual == [(*row, None) for row in rows]
    if encoding == "utf-8":
        single_task_df = spark.read.csv(
            str(path), header=True, escape='"', multiLine=True, inferSchema=True
        )
        assert (
            sorted(single_task_df.collect()) == rows
            and get_partition_count(single_task_df) == 1
        )
        assert infer_column_types(spark, str(path), {}, multiline=True) == dict(
            single_task_df.dtypes
        )


@pytest.mark.usefixtures("tiny_ranges")
def test_unescaped_quotes_and_malformed_records_do_not_affect_valid_records(
    spark, tmp_path
):
    valid_rows = [(row_id, "two\r\nlines", 1.0, "") for row_id in range(60)]
    malformed_csv = '\n100,a 5" disk,2,x\n101,"no\nnumber",many,x\n102,too few\n'
    header = ",".join(TYPES) + "\n"
    (tmp_path / "a.csv").write_bytes(
        ("\ufeff" + header + malformed_csv + to_csv_string(valid_rows)).encode()
    )
    (tmp_path / "b.csv").write_text(header)
    (tmp_path / "c.csv").write_text("")
    actual = sorted(read_csv(spark, str(tmp_path), TYPES, multiline=True).collect())
    assert actual[:60] == [(*row[:3], None, None) for row in valid_rows]
    assert actual[60] == (100, 'a 5" disk', 2, "x", None)
    assert [row[-1] for row in actual[61:]] == [
        '101,"no\nnumber",many,x',
        "102,too few",
    ]
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), dict(reversed(TYPES.items())), multiline=True)


@pytest.mark.usefixtures("tiny_ranges")
@pytest.mark.parametrize("most_bytes", [300, 1_000])
def test_unterminated_quote_yields_bounded_malformed_chunks(
    spark, tmp_path, most_bytes
):
    (tmp_path / "a.csv").write_text(
        'id,note\n1,fine\n2,"open\n' + "3,swallowed\n" * 400
    )
    actual = split_records(spark, str(tmp_path), most_bytes).collect()
    assert sorted(row.record for row in actual if row.is_sound) == [
        b"1,fine",
        b"id,note",
    ]
    assert sum(row.record.count(b"swallowed") for row in actual) == 400
    assert max(len(row.record) for row in actual) < 1_000
