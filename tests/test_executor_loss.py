"""Queries that rely on blocks, row positions or iteration must recover from losing all shuffle output."""

import pytest

from claimloom.queries import cleaning, cleaning_sql, warehouse, warehouse_sql
from tests.support import assert_same_rows, run_sql

CASES = {
    cleaning.clean_claims: cleaning_sql.CLEAN_CLAIMS,
    cleaning.duplicate_clusters: cleaning_sql.DUPLICATE_CLUSTERS,
    warehouse.provider_ranking: warehouse_sql.PROVIDER_RANKING,
    warehouse.claim_status_history: warehouse_sql.CLAIM_STATUS_HISTORY,
}


def simulate_shuffle_loss(spark):
    """Unregister the only executor's shuffle output, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("query", CASES)
def test_lost_stages_are_recomputed_with_same_result(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    expected = run_sql(CASES[query], awkward_dir)
    for _ in range(2):
        simulate_shuffle_loss(spark)
        assert_same_rows(result_df.toArrow(), expected)
