"""Tests that results are unchanged when a task fails after reading its input and is retried."""

import pytest

from polypin.llm.packing import pack_documents
from polypin.llm.simhash import near_duplicate_groups
from polypin.llm.substring_dedup import remove_repeated_passages
from polypin.llm.suffix_dedup import remove_repeated_bytes
from polypin.workspace import checkpoint
from tests.llm import corpus
from tests.support.compare import rows
from tests.support.frames import fail_first_attempt

OPERATORS = [
    pack_documents,
    near_duplicate_groups,
    remove_repeated_passages,
    remove_repeated_bytes,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retry_causes_no_data_loss_or_false_duplicates(spark, operator):
    documents_df = checkpoint(
        corpus.make_documents_df(spark, corpus.generate_edge_case_corpus(count=20), 2)
    )
    corpus.assert_rows(
        operator(fail_first_attempt(documents_df)), rows(operator(documents_df))
    )
