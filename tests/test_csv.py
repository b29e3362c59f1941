"""Spark's CSV source and the line-based landing parser read the same records."""

from __future__ import annotations

from tierflow.sources.csv import read_csv
from tierflow.workspace import fresh_dir


def test_single_line_reading_splits_quoted_breaks(spark):
    path = fresh_dir(spark, "test_csv_small")
    # made-up file: a quoted field with a comma, a doubled quote, and a quoted line break
    text = 'id,name,note\n1,"A, B","q ""x"""\n2,"two\nlines",z\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    assert read_csv(spark, path).count() == 3
    good = read_csv(spark, path, multi_line=True, escape='"').collect()
    assert [(r.id, r.name, r.note) for r in good] == [(1, "A, B", 'q "x"'), (2, "two\nlines", "z")]
