from featureline.functions import features as fx
from featureline.functions.udfs import batch_feature, row_feature, scalar_feature
from featureline.plans.user_functions import blend, gated_gap


def test_adapters_equal_native_rules(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.uniform(0, 1), rnd.uniform(0, 1), rnd.uniform(-2, 2)) for _ in range(300)] + [(None, 0.5, 0.1)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = df.select(
        fx.threshold_blend("a", "b").alias("n12"),
        scalar_feature(blend)("a", "b").alias("s12"),
        batch_feature(blend)("a", "b").alias("b12"),
        fx.gated_gap("a", "b", "c").alias("n13"),
        batch_feature(gated_gap)("a", "b", "c").alias("b13"),
        "a", "b", "c",
    )
    out = row_feature(out, "r13", lambda r: gated_gap(r["a"], r["b"], r["c"]), ["a", "b", "c"])
    for r in out.collect():
        assert r["n12"] == r["s12"] == r["b12"]
        assert r["n13"] == r["b13"] == r["r13"]


def test_user_features_run_as_arrow_batches(spark, sf01):
    from featureline.plans.user_functions import user_function_features

    plan = user_function_features(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
