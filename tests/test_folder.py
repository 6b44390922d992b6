"""Folder loading on files written by the test; all content is made up."""

import os

import pytest

from lurekit.sources import folder


def _write(d, name, data):
    with open(os.path.join(d, name), "wb") as fh:
        fh.write(data)


def test_csv_first_with_quoted_multiline_field(spark, scratch):
    _write(scratch, "dataset.csv", b'text,label\n"a, ""b""\nc",1\nplain,0\n')
    _write(scratch, "dataset.parquet", b"")
    name, df = folder.load_dataset(spark, scratch)
    assert name == "dataset.csv"
    assert sorted(map(tuple, df.collect())) == [('a, "b"\nc', 1), ("plain", 0)]


def test_tab_file_and_fallthrough(spark, scratch):
    _write(scratch, "dataset", b"")
    _write(scratch, "dataset.txt", b"v1\tv2\nham\thello, you\n")
    name, df = folder.load_dataset(spark, scratch)
    assert name == "dataset.txt" and df.columns == ["v1", "v2"]
    assert [tuple(r) for r in df.collect()] == [("ham", "hello, you")]


def test_nothing_loads(spark, scratch):
    with pytest.raises(folder.NoDatasetFound):
        folder.load_dataset(spark, scratch)


def test_preparation_of_a_loaded_folder(spark, scratch):
    from lurekit.plans.jobs import run_preparation
    from lurekit.sources.sinks import read_training_csv

    rows = "".join(f"Win a prize {i} now,spam\nlunch at noon {i},ham\n" for i in range(60))
    _write(scratch, "dataset.csv", ("text,label\n" + rows).encode())
    _, raw = folder.load_dataset(spark, scratch)
    result = run_preparation(spark, raw, os.path.join(scratch, "out"))
    back = read_training_csv(spark, result.training_path)
    assert back.count() == 120 and result.sample_path is not None
    top = spark.read.parquet(result.reports["top_words"]).orderBy("rank").collect()
    assert [r.word for r in top[:2]] == ["win", "prize"] and top[0].n == 60


def test_file_that_breaks_late_is_skipped(spark, scratch):
    _write(scratch, "dataset.csv", b"text,label\n" + b"fine,1\n" * 5000 + b"one,0,too many\n")
    _write(scratch, "dataset.txt", b"text\tlabel\nhello\t0\n")
    name, df = folder.load_dataset(spark, scratch)
    assert name == "dataset.txt" and df.count() == 1


def test_export_at_a_fixed_path_shows_the_latest_run(spark, scratch):
    from lurekit.sources import sinks

    path = os.path.join(scratch, "export")
    with pytest.raises(FileNotFoundError):
        sinks.read_published_csv(spark, path)
    for rows in ([("first", 1), ("", 0)], [("second", 0)]):
        sinks.publish_training_csv(spark.createDataFrame(rows, sinks.TRAINING_SCHEMA), path)
        assert sorted(map(tuple, sinks.read_published_csv(spark, path).collect())) == sorted(rows)


def test_preparation_binds_columns_by_type_on_request(spark, scratch):
    from lurekit.operators.prepare import ColumnBindingError
    from lurekit.plans.jobs import prepare_table

    raw = spark.createDataFrame([("Win now", 1)], "note string, mark int")
    with pytest.raises(ColumnBindingError):
        prepare_table(raw)
    assert prepare_table(raw, by_type=True).select("cleaned_text", "label").collect() == [("win now", 1)]
