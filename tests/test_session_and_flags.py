from pyspark.sql import functions as F

from salesyard.operators.extract import extract_sales_reps
from salesyard.plans import jobs
from salesyard.session import new_run_location, work_root


def test_runs_get_fresh_locations_under_the_shared_folder(spark):
    root = work_root(spark)
    (db1, loc1), (db2, loc2) = new_run_location(spark, "star"), new_run_location(spark, "star")
    assert db1 != db2 and loc1 != loc2
    assert loc1.startswith(root + "/star-") and db1.startswith("star_")
    assert spark.sparkContext.getCheckpointDir()


def test_ssn_flag_count_against_expected(spark, tiny):
    flagged = extract_sales_reps(jobs.landed_rows(spark, tiny)).filter(F.col("_error_ssn_format")).count()
    assert jobs.check_ssn_flag_count(spark, tiny, expected=flagged).first()["passed"]
    row = jobs.check_ssn_flag_count(spark, tiny, expected=flagged + 1).first()
    assert not row["passed"] and row["observed"] == flagged and row["column"] == "_error_ssn_format"
