"""Sends the package to the session's Python workers before any test of this folder."""

from __future__ import annotations

import pytest

from marketlake.llm.corpus import prepare_session


@pytest.fixture(autouse=True)
def shipped(spark):
    prepare_session(spark)
