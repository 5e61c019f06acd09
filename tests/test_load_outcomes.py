"""A failing dataset or data test ends the run, but only after everything is reported."""

import pytest

from parcelflow.plans.pipeline import LoadError, load_each
from parcelflow.plans.quality import DataTestError, require_passing


def test_other_datasets_load_before_the_run_fails():
    loaded = []

    def load(name):
        if name == "drivers":
            raise ValueError("repeated key")
        loaded.append(name)
        return 3

    with pytest.raises(LoadError, match="drivers.*repeated key") as error:
        load_each(load, ["drivers", "vehicles", "locations"])
    assert sorted(loaded) == ["locations", "vehicles"]
    assert error.value.outcomes["vehicles"] == 3
    assert load_each(load, ["vehicles"]) == {"vehicles": 3}


def test_failed_data_tests_are_named(spark):
    report = spark.createDataFrame([("a", 0, False), ("b", 2, True)], "test_name string, failures long, should_error boolean")
    with pytest.raises(DataTestError, match="1 data tests failed: b"):
        require_passing(report)
    require_passing(report.filter("failures = 0"))
