import pytest

from matinee.llm.bpe import Tokenizer
from matinee.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deleted,
    inserted,
    compute_revision_deltas,
)
from matinee.sources.store import Store
from tests.compare import rows
from tests.llm.texts import add_conflicting_columns

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TOKENIZERS = [Tokenizer(BYTE_VOCAB, "v1"), Tokenizer(BYTE_VOCAB | {b"ab": 256}, "v2")]


@pytest.fixture
def ledger(spark, output) -> TokenLedger:
    return TokenLedger(Store(spark, output)["totals"])


@pytest.fixture
def counted(table):
    def count_doc_tokens(*docs: tuple):
        docs = table(docs, "source string, lang string, text string")
        return count_tokens(
            add_conflicting_columns(docs, "n_tokens", "n_docs", "tokenizer_version"),
            TOKENIZERS,
        )

    return count_doc_tokens


def test_totals_reflect_inserts_revisions_and_deletes(ledger, counted):
    long_doc = ("web", "en", "ab" * 100_000)
    outdated_doc = ("web", "de", "abé")
    deleted_doc = ("news", "fr", "ab")
    ledger.commit(
        0,
        inserted(
            counted(long_doc, long_doc, outdated_doc, deleted_doc, (None, None, None))
        ),
    )
    ledger.commit(
        1,
        compute_revision_deltas(counted(outdated_doc), counted(("web", "en", "abc"))),
        deleted(counted(deleted_doc, long_doc)),
    )
    assert rows(ledger.totals()) == [
        (None, None, "v1", 1, 0, 0),
        (None, None, "v2", 1, 0, 0),
        ("web", "en", "v1", 2, 200_003, 200_003),
        ("web", "en", "v2", 2, 100_002, 200_003),
    ]


def test_batch_commit_is_idempotent(ledger, counted, stop_before_commit):
    changes = inserted(counted(("web", "en", "ab")))
    assert ledger.commit(0, changes)
    with stop_before_commit("totals"):
        ledger.commit(1, changes)
    assert [ledger.commit(batch_id, changes) for batch_id in (1, 1, 0)] == [
        True,
        False,
        False,
    ]
    assert rows(ledger.totals().select("n_docs", "n_tokens")) == [(2, 2), (2, 4)]


def test_rejects_batch_gaps_and_negative_totals(ledger, counted):
    ledger.commit(0, inserted(counted()))
    with pytest.raises(ValueError, match="batch 1 must be committed"):
        ledger.commit(2, inserted(counted()))
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(1, deleted(counted(("web", "en", "ab"))))
    assert ledger.last_batch() == 0 and ledger.totals().isEmpty()
