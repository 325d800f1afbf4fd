"""Physical-plan properties that matter at scale."""

from featureline.operators.ordering import with_chunks
from featureline.plans import row_order
from featureline.plans import series_features as sf
from featureline.sources.files import read_table

AGGREGATES = ("HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec")


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _walk(node):
    yield node
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        yield from _walk(node.initialPlan())
    for child in _children(node):
        yield from _walk(child)


def _name(node):
    return node.getClass().getSimpleName()


def _single_partition_exchanges(plan):
    return [n for n in _walk(plan) if _name(n) == "ShuffleExchangeExec"
            and "SinglePartition" in n.outputPartitioning().toString()]


def test_feature_job_plan(spark, sf01):
    wide, narrow = sf._inputs(spark, sf01)
    plan = sf.series_features(wide, narrow)._jdf.queryExecution().executedPlan()
    exchanges = [n for n in _walk(plan) if _name(n) == "ShuffleExchangeExec"]
    ranges = [n for n in exchanges if "rangepartitioning" in n.outputPartitioning().toString().lower()]
    assert len(ranges) == 1
    assert not _single_partition_exchanges(plan)
    assert not [n for n in _walk(plan) if "Python" in _name(n)]


def test_no_shuffle_carries_derived_columns(spark, sf01):
    wide, narrow = sf._inputs(spark, sf01)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sf.series_features(wide, narrow)._jdf.queryExecution().executedPlan()
        exchanges = [n for n in _walk(plan) if _name(n) == "ShuffleExchangeExec"]
        assert len(exchanges) >= 3
        assert not [n for n in exchanges if "_scaled" in n.output().toString() or "feature" in n.output().toString()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_positions_gather_only_summaries(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    for df in (row_order.sequence_number(spark, sf01), with_chunks(wide, ["event_time1", "site_id"], 16)):
        plan = df._jdf.queryExecution().executedPlan()
        singles = _single_partition_exchanges(plan)
        assert singles
        for ex in singles:
            assert any(_name(n) in AGGREGATES for n in _walk(ex))
