import os

from basinlake.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_a_result(spark, sf_small, scratch_dir):
    jobs = available_jobs()
    assert {"build_production_warehouse", "top_oil_producers", "stream_daily_sentiment"} <= set(jobs)
    out = os.path.join(scratch_dir, "counts")
    main(["build_production_warehouse", "--source", sf_small, "--target", os.path.join(scratch_dir, "wh"),
          "--output", out])
    rows = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert len(rows) == 8 and rows["field_codes"] == 84
