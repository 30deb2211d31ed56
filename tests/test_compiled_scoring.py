"""Holdout scoring limits generated method size so that the JVM can JIT-compile the code."""

import pytest

from tests.support import assert_tables_equal
from tillcast.plans import holdout
from tillcast.sources.storage import materialize

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def forecast(spark, folder):
    holdout.boosted_trees_forecast(spark, folder, trees=1)


@pytest.mark.parametrize("module, job", [(holdout, forecast)])
def test_codegen_method_limit_preserves_predictions(
    spark, awkward_dir, module, job, monkeypatch
):
    calls = []

    def materialize_spy(scored):
        calls.append(
            (spark.conf.get(METHOD_LIMIT_SETTING), scored, materialize(scored))
        )
        return calls[-1][-1]

    monkeypatch.setattr(module, "materialize", materialize_spy)
    job(spark, awkward_dir)
    ((limit, scored, materialized),) = calls
    assert (limit, spark.conf.get(METHOD_LIMIT_SETTING, None)) == ("8000", None)
    assert_tables_equal(materialized, scored)
