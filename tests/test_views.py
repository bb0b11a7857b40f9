"""Views registered for SQL give the same rows as the jobs, and a SQL query
over them still reads only the columns it uses."""

from __future__ import annotations

from adlytics import jobs
from adlytics.plans.views import register_views
from tests.conftest import data_dir
from tests.helpers import diff, rows_of_spark


def test_sql_over_views_matches_the_jobs(spark):
    root = f"{data_dir()}/odd"
    names = register_views(spark, root)
    assert {"f_tagloads", "f_impressions", "dim_campaigns"} <= set(names)
    counts = spark.sql(
        "SELECT domain, url, count(*) AS tagloads FROM f_tagloads GROUP BY domain, url")
    got, want = rows_of_spark(counts), rows_of_spark(jobs.article_tagload_counts(spark, root))
    assert got == want, diff(got, want)
    assert spark.sql("SELECT count(*) FROM f_clicks").first()[0] == \
        jobs.build_clicks_fact(spark, root).count()


def test_sql_over_views_prunes_the_scan(spark):
    register_views(spark, f"{data_dir()}/odd")
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = spark.sql("SELECT brand_id, count(DISTINCT did) FROM f_impressions GROUP BY brand_id")
        scan = [line for line in plan._jdf.queryExecution().sparkPlan().toString().splitlines()
                if "FileScan" in line][0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = scan.split("ReadSchema: ")[1]
    assert "did:string" in read
    assert "product_name" not in read and "ua:" not in read
