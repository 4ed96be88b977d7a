"""The command line finds jobs by name."""

from __future__ import annotations

import pytest

from feedlens.__main__ import find_job
from feedlens.plans import batch, questions, streams


def test_find_job():
    assert find_job("top_category_by_country") is questions.top_category_by_country
    assert find_job("batch_archive_answers") is batch.batch_archive_answers
    assert find_job("stream_all_feeds") is streams.stream_all_feeds


def test_unknown_or_imported_names_are_rejected():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("archived_feeds_missing")
