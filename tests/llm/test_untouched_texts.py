"""Test that deduplication does not shuffle unmodified documents."""

import pytest
from matinee.llm.repeats import remove_repeats
from matinee.sources.scratch import materialize
from tests.llm.texts import generate_text


@pytest.mark.parametrize("operator, kept", [(remove_repeats, 402)])
def test_unique_documents_are_not_shuffled(table, rng, shuffled_bytes, operator, kept):
    texts = [generate_text(rng, 300) for _ in range(400)]
    result_df = operator(
        materialize(table([*enumerate(texts), (0, texts[0]), (400, texts[1])]), "docs")
    )
    assert shuffled_bytes(result_df) < sum(map(len, texts)) / 10
    assert result_df.count() == kept
