"""Landing CSV lines: header styles, line kinds, and colliding header names."""

from __future__ import annotations

import pytest

from cuvee.plans.landing import SAMPLE_COLUMNS
from cuvee.sources import landing

HEADER = ";".join(f'"{c.replace("_", " ")}"' for c in SAMPLE_COLUMNS)
ROW = ";".join(["7.0", "0.27", "0.36", "20.7", "0.045", "45", "170", "1.001", "3.0", "0.45", "8.8", "6"])


def _lines(spark, name, texts):
    return spark.createDataFrame([(i, name, i + 1, t) for i, t in enumerate(texts)],
                                 "line_id long, file_name string, line_no int, line string")


def test_header_styles_and_line_kinds(spark):
    # a made-up landing file: byte-order mark, quoted names, CRLF endings, a blank line, a repeated
    # header, a short row and a row with an empty field
    texts = ["\ufeff" + HEADER + "\r", ROW + "\r", "", "\ufeff" + HEADER, "7.0;0.27\r", ROW.replace("0.045", "") + "\r"]
    lines = _lines(spark, "landing/red/2026-03-14/lab.csv", texts)
    kinds = [r.kind for r in landing.classified_lines(lines).orderBy("line_no").collect()]
    assert kinds == ["row", "blank", "header_repeat", "reject", "row"]
    head = landing.file_headers(lines).first()
    assert (head.colour, head.has_bom, head.quoted_header, head.crlf) == ("red", True, True, True)
    rows = landing.parsed_rows(lines, SAMPLE_COLUMNS).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 6] and rows[0].is_red == 1.0 and rows[1].chlorides is None
    assert rows[0].pH == "3.0" and rows[0].quality == "6"


def test_colliding_header_names_fail(spark):
    # made-up header where two names normalize alike
    lines = _lines(spark, "landing/white/x.csv", ["a b;a_b;c", "1;2;3"])
    with pytest.raises(ValueError):
        landing.check_header_names(landing.header_columns(lines))


def test_rows_of_unknown_colours_are_quarantined(spark):
    # a made-up file of a third colour
    lines = _lines(spark, "landing/rose/x.csv", [HEADER, ROW, ROW, "1;2"])
    assert [r.kind for r in landing.classified_lines(lines).orderBy("line_no").collect()] == ["row", "row", "reject"]
    assert landing.parsed_rows(lines, SAMPLE_COLUMNS).count() == 0
    assert landing.rejected_lines(lines).count() == 1 and landing.quarantined_lines(lines).count() == 3


def test_tables_of_an_earlier_load_stay_readable(spark, small_dir, tmp_path):
    from cuvee.plans.landing import prepare_sample_tables
    first = prepare_sample_tables(spark, small_dir, location=str(tmp_path / "a"))
    second = prepare_sample_tables(spark, small_dir, location=str(tmp_path / "b"))
    assert first.count() == second.count() > 0


def _land(folder, name, text):
    path = folder / "files" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_files_are_taken_once_as_they_land(spark, tmp_path):
    from cuvee.streaming.landing import ingest_landing_files
    # made-up files: another order of columns, CRLF endings, bad lines, a third colour, a name given twice
    swapped = ";".join(HEADER.split(";")[::-1])
    _land(tmp_path, "landing/white/a b+c%.csv", f"﻿{HEADER}\r\n{ROW}\r\n\r\n1;2\r\n﻿{HEADER}\r\n{ROW}\r\n")
    _land(tmp_path, "landing/rose/x.csv", f"{HEADER}\n{ROW}\n")
    run = [spark, str(tmp_path / "files"), str(tmp_path / "ws")]
    samples, quarantine = ingest_landing_files(*run)
    assert [(r.file_name, r.is_red, r.fixed_acidity, r.quality) for r in samples.collect()] == 2 * [
        ("landing/white/a b+c%.csv", 0.0, "7.0", "6")]
    assert {(r.file_name, r.field_count, r.line) for r in quarantine.collect()} == {
        ("landing/white/a b+c%.csv", 2, "1;2"), ("landing/rose/x.csv", 12, ROW)}
    _land(tmp_path, "landing/red/y.csv", f"{swapped}\n{ROW.replace('0.27', '')}")
    _land(tmp_path, "landing/red/z.csv", f"{HEADER.replace('density', 'alcohol')}\n{ROW}\n")
    _land(tmp_path, "landing/red/empty.csv", "")
    for _ in range(2):
        samples, quarantine = ingest_landing_files(*run)
        late = samples.where("is_red = 1").collect()
        assert samples.count() == 3 and [(r.quality, r.alcohol, r.fixed_acidity) for r in late] == [("7.0", None, "6")]
        assert quarantine.count() == 3


def test_the_header_counts_for_all_pieces_of_a_large_file(spark, tmp_path):
    from cuvee.streaming.landing import ingest_landing_files
    rows = [ROW.replace("7.0", f"{i}.5") for i in range(4000)]
    _land(tmp_path, "landing/red/large.csv", "\n".join([HEADER, *rows]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        samples, _ = ingest_landing_files(spark, str(tmp_path / "files"), str(tmp_path / "ws"))
        assert sorted(float(r.fixed_acidity) for r in samples.collect()) == [i + 0.5 for i in range(4000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
