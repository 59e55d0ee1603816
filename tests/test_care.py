"""Episodes of care against their SQL statement."""

from clinicflow.plans import care
from clinicflow.plans.sqlfiles import load_sql
from tests.compare import assert_same


def test_episodes_match_sql(spark, sf001, duck, odd, duck_odd):
    assert assert_same(care.care_episodes(spark, sf001), duck, load_sql("care_episodes")) > 0
    assert_same(care.care_episodes(spark, odd), duck_odd, load_sql("care_episodes"))
