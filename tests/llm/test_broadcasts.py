"""Test that tables that scale with the corpus respect the session's broadcast join threshold."""

import pytest
from matinee.llm.repeats import remove_repeats
from matinee.sources.scratch import materialize
from tests.llm.texts import generate_text


@pytest.mark.parametrize("operator, kept", [(remove_repeats, 3)])
def test_deduplication_does_not_force_broadcast(
    table, rng, configure, written_plans, operator, kept
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    text = generate_text(rng, 300)
    docs_df = table(enumerate([text, f"{text} again", generate_text(rng, 300)]))
    assert materialize(operator(docs_df), "deduplicated").count() == kept
    plans = written_plans()
    assert "Join" in plans and "BroadcastExchange" not in plans
