"""Spreadsheet operators on a sheet built here."""

from pyspark.sql import functions as F

from ridelake.operators.sheets import forward_fill, promote_header, skip_sheets, take_until_blank


def test_sheet_operators(spark):
    rows = spark.createDataFrame(
        [
            (1, 0, "Summary", 0, "x"),
            (1, 1, "Wk 1", 0, "banner"),
            (1, 1, "Wk 1", 1, "header"),
            (1, 1, "Wk 1", 2, "a"),
            (1, 1, "Wk 1", 3, None),
            (1, 1, "Wk 1", 4, "b"),
            (1, 1, "Wk 1", 5, "footer"),
        ],
        "delivery_id long, sheet_idx int, sheet_name string, row_idx long, v string",
    ).withColumn("cells", F.array(F.struct(F.col("v").alias("text"))))
    kept = skip_sheets(rows, ["summary", "sheet"])
    assert kept.select("sheet_name").distinct().collect() == [("Wk 1",)]
    header, body = promote_header(kept, ["delivery_id", "sheet_idx"], skip_top=1, skip_bottom=1)
    assert [r.header[0].text for r in header.collect()] == ["header"]
    assert sorted(r.row_idx for r in body.collect()) == [2, 3, 4]
    filled = forward_fill(body, ["delivery_id", "sheet_idx"], {"label": "v"}).orderBy("row_idx")
    assert [r.label for r in filled.collect()] == ["a", "a", "b"]
    cut = take_until_blank(body, ["delivery_id", "sheet_idx"], F.col("v").isNull())
    assert [r.row_idx for r in cut.collect()] == [2]
