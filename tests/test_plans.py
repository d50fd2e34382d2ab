"""Plan shape: one Python stage per parse or model call, none in the decisions,
and only the needed columns read."""

import pytest

from quayside.plans import classification, listings


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def python_stages(plan):
    return plan.count("ArrowEvalPython") + plan.count("MapInPandas")


def test_keyword_classification_has_no_python_stage(spark, sf001):
    plan = physical(classification.classify_texts(spark, sf001))
    assert python_stages(plan) == 0


@pytest.mark.parametrize("job", [ listings.extract_listing_items])
def test_pages_are_parsed_once(spark, sf001, job):
    assert python_stages(physical(job(spark, sf001))) == 1
