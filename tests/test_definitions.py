"""Test that every job expressible in SQL matches its reference query."""

import pytest

from copaylake.reports import REPORTS
from copaylake.silver import entities
from copaylake.sources.schemas import CLAIMS, PRIOR_AUTHS, QUOTES
from copaylake.sources.stores import read_feed
from copaylake.sql import list_query_names, load_query
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("data", ["messy_dir", "small_dir"])
@pytest.mark.parametrize(
    "name", [name for name in list_query_names() if name in REPORTS]
)
def test_report_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(REPORTS[name](spark, data_dir), load_query(name), data_dir)


@pytest.mark.parametrize(
    ("entity", "source"),
    [
        (entities.current_quotes, QUOTES),
        (entities.standing_claims, CLAIMS),
        (entities.case_states, PRIOR_AUTHS),
    ],
)
def test_entity_matches_reference_sql(spark, messy_dir, entity, source):
    assert_matches_sql(
        entity(read_feed(spark, messy_dir, source)),
        load_query(entity.__name__),
        messy_dir,
    )
