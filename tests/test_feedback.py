"""Jobs on landed batches: CSV files, corrections and drift; records are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections import Counter

import pytest

from loanscope import schemas
from loanscope.__main__ import main
from loanscope.operators import corrections, drift, gate
from loanscope.sources.tables import read_incoming_csv
from tests.conftest import data_root


def record(n, **changed):
    fields = dict(zip(schemas.LOAN_FIELDS, [
        f"LN{n}", f"DISB2026050100{n:04d}", "C1", "internal_core", "2026-05-01", "2026-05-01", "1000", "0.1",
        "12", "active", "CA"]))
    return list((fields | changed).values())


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([schemas.LOAN_FIELDS, *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_values_with_commas_quotes_and_line_breaks_survive(spark, tmp_path, end):
    odd = ['a, "b"', "two\nlines", "two\r\nlines", " padded ", 'back\\slash"', "é😀", "'single'"]
    write(tmp_path / "batch_7.csv", [record(i, customer_id=v) for i, v in enumerate(odd)], end)
    write(tmp_path / "batch_8.csv", [record(1, region="", customer_id="NA"), record(2)], end)
    got = {(r.batch_id, r.row_index): r for r in read_incoming_csv(spark, str(tmp_path)).collect()}
    want = odd if end == "\n" else [v.replace("\r\n", "\n") for v in odd]
    assert [got[7, i].customer_id for i in range(len(odd))] == want and len(got) == len(odd) + 2
    assert got[8, 0].customer_id is None and got[8, 0].region is None and got[8, 1].region == "CA"


def test_wrong_header_is_an_error(spark, tmp_path):
    (tmp_path / "batch_1.csv").write_text(",".join(reversed(schemas.LOAN_FIELDS)) + "\n" + ",".join(record(1)) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_incoming_csv(spark, str(tmp_path)).collect()


def test_command_line_validates_files_and_overwrites(spark, tmp_path, capsys):
    base, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "out")
    first, second = tmp_path / "batch_1.csv", tmp_path / "batch_2.csv"
    write(first, [record(1, customer_id="x\ny"), record(2, disbursement_amount="-5"), record(3, region="")])
    write(second, [record(4)])

    def read(name):
        files = [f for f in os.listdir(f"{out}/{name}") if f.endswith(".csv")]
        return [r for f in files for r in csv.DictReader(open(f"{out}/{name}/{f}", newline=""))]

    assert main(["validate-csv", base, out, str(first), str(second)]) == 0
    assert "|       4|       3|       1|     2|" in capsys.readouterr().out
    assert sorted(r["customer_id"] for r in read("accepted")) == ["C1", "C1", "x\ny"]
    assert [r["error_code"] for r in read("error_log") if r["rule_type"] == "strong"] == ["INVALID_AMOUNT"]
    assert main(["validate-csv", base, out, str(second)]) == 0
    assert len(read("accepted")) == 1 and read("rejected") == [] == read("error_log")
    header = next(open(f"{out}/error_log/{f}") for f in os.listdir(f"{out}/error_log") if f.endswith(".csv"))
    assert "error_code" in header.readline()


def test_first_later_batch_corrects_a_record(spark):
    days = {10: 1, 11: 3, 12: 3, 13: 9}
    rows = [(10, 0, *record(1, interest_rate="x")), (10, 1, *record(2, loan_id="NA", interest_rate="x")),
            (10, 2, *record(3, loan_id="LN1")), (11, 0, *record(4, interest_rate="9", term_months="")),
            (12, 0, *record(5, loan_id="LN1")), (12, 1, *record(6, loan_id="LN4")), (13, 0, *record(7, loan_id="LN1")),
            (13, 1, *record(8, loan_id="LN4")), (13, 2, *record(9, source_system=None, interest_rate="x"))]
    rows = [(*r, dt.datetime(2026, 5, days[r[0]], 23, 30)) for r in rows]

    def found(batches):
        landed = spark.createDataFrame([r for r in rows if r[0] in batches], schemas.INCOMING_LOANS)
        lab = gate.label(landed, landed.select("disbursement_id").where("false"))
        return {(r.batch_id, r.row_index): (r.error_codes, r.corrected_batch_id, r.days_to_correct)
                for r in corrections.follow(lab, corrections.arrivals(landed)).collect()}

    wrong = ["INVALID_INTEREST_RATE_TYPE"]
    assert found(days) == {
        (10, 0): (wrong, 12, 2), (10, 1): (["INVALID_INTEREST_RATE_TYPE", "MISSING_REQUIRED_FIELD"], None, None),
        (11, 0): (["INVALID_INTEREST_RATE", "MISSING_REQUIRED_FIELD"], 12, 0),
        (13, 2): (["INVALID_INTEREST_RATE_TYPE", "MISSING_REQUIRED_FIELD"], None, None)}
    # Batches that arrive later do not change an answer.
    assert found([10, 11, 12]).items() <= found(days).items()


def test_distances_equal_a_plain_version(spark):
    schema = "month string, disbursement_amount double, interest_rate double, term_months int, " \
             "source_system string, region string"
    new = [("a", 5.0, 0.1, 12, "x", None), ("a", 7.0, 0.1, 0, "x", "CA"), ("a", 7.0, None, 6, "", "ca"),
           ("b", 1.0, None, 6, "z", "CA")]
    old = [(None, float(i % 9), 0.1 * (i % 3), 12, "xyz"[i % 3], [None, "CA", "NY"][i % 3]) for i in range(20)]
    got = {(r.month, r.feature): r for r in drift.input_drift(
        spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)).collect()}
    assert len(got) == 12
    for at, name in ((1, "disbursement_amount"), (2, "interest_rate"), (3, "term_months")):
        for month in "ab":
            a, b = ([r[at] for r in rows if r[0] == m and r[at] is not None] for rows, m in ((new, month), (old, None)))
            r = got[month, name]
            assert (r.incoming_rows, r.book_rows) == (len(a), 20)
            want = max((abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / 20) for x in a + b), default=0) \
                if a else None
            assert r.distance == (want if want is None else pytest.approx(want))
    assert got["a", "monthly_payment"].incoming_rows == 2
    for at, name in ((4, "source_system"), (5, "region")):
        for month in "ab":
            a, b = (Counter(r[at] for r in rows if r[0] == m) for rows, m in ((new, month), (old, None)))
            want = sum(abs(a[v] / a.total() - b[v] / 20) for v in a | b) / 2
            assert got[month, name].distance == pytest.approx(want)
