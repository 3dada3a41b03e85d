"""Plan shape: no Python in the hot path, pruned scans, pre-shuffle limits."""

from ledgerline import jobs
from ledgerline.plans import cleaning


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (jobs.enrich_orders, jobs.monthly_revenue, jobs.regional_analysis, jobs.top_customers,
                jobs.customer_quality_report):
        text = plan(job(spark, d))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dedup_limits_rows_before_the_shuffle(spark, data_root):
    df = cleaning.clean_customers(spark.read.parquet(f"{data_root}/sf0.001/customer_extract.parquet"))
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(jobs.region_customer_count(spark, f"{data_root}/sf0.001"))
    assert "loaded_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hot_null_key_is_split_in_the_customer_join(spark):
    from pyspark.sql import functions as F

    from ledgerline.plans import enrich
    # a third of all order lines carry no customer id: one hot join key
    orders = spark.range(60000).select(
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("C"), (F.col("id") % 5000).cast("string"))).alias("customer_id"),
        F.lit("p").alias("product"), F.lit(1).cast("decimal(18,4)").alias("amount"),
        F.col("id").alias("line_no"))
    customers = spark.range(5000).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
        F.lit("n").alias("name"), F.lit(None).cast("string").alias("email"),
        F.lit("North").alias("region"), F.lit(None).cast("date").alias("signup_date"),
        F.lit(True).alias("is_valid_email"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = enrich.join_customers(orders, customers)
        assert len(joined.collect()) == 60000  # runs this plan, so its final form is kept
        text = plan(joined)
        assert "SortMergeJoin(skew=true)" in text and "AQEShuffleRead skewed" in text
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_jobs_read_only_the_tables_they_report_on(spark, data_root):
    def tables_read(job):
        return {f.split("/")[-1] for f in job(spark, f"{data_root}/sf0.001").inputFiles() if "_extract." in f}

    for job in (jobs.monthly_revenue, jobs.category_performance, jobs.customer_monthly_spend):
        assert "customer_extract.parquet" not in tables_read(job)
    for job in (jobs.status_distribution, jobs.reference_date, jobs.last_completed_order):
        assert tables_read(job) == {"order_extract.parquet"}  # no stored copy, so no medians
