"""Week boundaries do not move with the session time zone."""

import pytest

from tests.conftest import assert_same_rows, duck
from weekcast.plans import reports as R
from weekcast.plans.sql import reference_sql


@pytest.fixture
def mexico_city(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_late_rows_in_another_zone(spark, sf01, mexico_city):
    assert_same_rows(R.late_recorded_rows(spark, sf01), duck(sf01), reference_sql("late_recorded_rows"))
