import os

from salesyard.__main__ import main


def test_runs_a_job_by_name_and_writes_its_result(spark, tiny, scratch):
    out = os.path.join(scratch, "orders_by_state")
    main(["orders_by_state", tiny, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_prints_a_report(spark, tiny, capsys):
    main(["check_product_extremes", tiny, "--show", "4"])
    assert "color_adj" in capsys.readouterr().out
