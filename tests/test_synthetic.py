"""Synthetic customers: repeatable on any layout and close to the documented distributions."""

from pyspark.sql import functions as F

from churnscope.sources import synthetic, tables


def test_repeatable_and_distributions(spark, small_tables):
    seg = tables.read_table(spark, small_tables, "segment_plans")
    reg = tables.read_table(spark, small_tables, "region_plans")
    a = synthetic.synthetic_customers(spark, seg, reg, n=5000, seed=42)
    b = synthetic.synthetic_customers(spark, seg, reg, n=5000, seed=42).repartition(7)
    assert a.exceptAll(b).count() == 0 and a.count() == 5000
    s = a.agg(F.avg("frustration_score"), F.avg("tenure_months"), F.count_distinct("customer_id"),
              F.min("tenure_months"), F.max("tenure_months")).first()
    assert abs(s[0] - 46.9) <= 1.0 and abs(s[1] - 23.7) <= 1.5 and s[2] == 5000
    assert 1 <= s[3] and s[4] <= 120
    shares = {r[0]: r[1] / 5000 for r in a.groupBy("segment").count().collect()}
    plans = {r[0]: r[1] for r in seg.collect()}
    for k, p in plans.items():
        assert abs(shares[k] - p) <= 0.025


def test_ids_grow_past_six_digits(spark, small_tables):
    seg = tables.read_table(spark, small_tables, "segment_plans")
    reg = tables.read_table(spark, small_tables, "region_plans")
    df = synthetic.synthetic_customers(spark, seg, reg, n=1_000_001)
    last = df.orderBy(F.length("customer_id").desc(), F.col("customer_id").desc()).first()["customer_id"]
    assert last == "CUST_1000001"


def test_plan_tables_of_any_length(spark):
    share = F.when(F.col("id") == 0, 0.5).otherwise(0.5 / 20_000)
    plans = spark.range(20_001).select(F.format_string("S%05d", "id").alias("segment"), share.alias("population_share"),
                                       F.lit(100.0).alias("base_mrr"))
    regions = spark.createDataFrame([("North", 1.0), ("Nowhere", 0.0), (None, None)],
                                    "region string, population_share double")
    rows = synthetic.synthetic_customers(spark, plans, regions, n=20_000)
    got = rows.agg(F.count("segment"), F.avg((F.col("segment") == "S00000").cast("double")),
                   F.count_distinct("segment"), F.count_if(F.col("region") == "North")).first()
    assert got[0] == got[3] == 20_000 and abs(got[1] - 0.5) < 0.02
    assert 7_500 < got[2] < 8_200       # 10,000 draws among 20,000 equal shares
    none = synthetic.synthetic_customers(spark, plans.limit(0), regions, n=5)
    assert none.where("segment IS NULL AND mrr IS NULL").count() == 5
