"""check_row_counts against a manifest delivered beside the inputs."""

import json
import os

from salesyard.operators.extract import extract_sales_reps, order_records
from salesyard.plans import jobs


def _inputs_with_manifest(tiny, scratch, manifest):
    folder = os.path.join(scratch, "inputs")
    os.makedirs(folder)
    for name in ("fixed_width_orders", "tab_orders", "comma_orders", "order_feed", "catalog_xml"):
        os.symlink(os.path.join(tiny, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    with open(os.path.join(folder, "manifest.json"), "w") as fh:
        json.dump(manifest, fh)
    return folder


def test_delivered_manifest_is_used(spark, tiny, scratch):
    counted = jobs.manifest(spark, tiny)
    good = _inputs_with_manifest(tiny, scratch, {k: counted[k] for k in jobs.ROW_COUNT_NAMES})
    rows = {r["column"]: r for r in jobs.check_row_counts(spark, good).collect()}
    assert set(rows) == set(jobs.ROW_COUNT_NAMES)
    assert all(r["passed"] for r in rows.values())
    assert rows["batch_2019"]["observed"] == counted["line_items"]


def test_wrong_manifest_fails_its_rows(spark, tiny, scratch):
    counted = jobs.manifest(spark, tiny)
    wrong = {k: counted[k] for k in jobs.ROW_COUNT_NAMES}
    wrong["orders"] += 1
    folder = _inputs_with_manifest(tiny, scratch, wrong)
    rows = {r["column"]: r for r in jobs.check_row_counts(spark, folder).collect()}
    assert not rows["orders"]["passed"] and rows["stream"]["passed"]


def test_extracts_that_lose_or_repeat_rows_are_noticed(spark, tiny, monkeypatch):
    monkeypatch.setattr(jobs, "_extract_orders", lambda landed: order_records(landed))
    monkeypatch.setattr(jobs, "_extract_sales_reps", lambda landed: extract_sales_reps(landed).filter("not _error_ssn_format"))
    passed = {r["column"]: r["passed"] for r in jobs.check_row_counts(spark, tiny).collect()}
    assert {n for n, ok in passed.items() if not ok} == {"orders", "sales_reps"}
    assert not jobs.check_ssn_flag_count(spark, tiny).first()["passed"]
