"""The text operators run in Python workers, which must find the library."""

from __future__ import annotations

import pytest

from levelscope.session import share_library


@pytest.fixture(scope="package", autouse=True)
def shared_library(spark):
    share_library(spark)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Invented texts that operators must take without crashing."""
    return [None, "", " ", "\n\t", "a", "...", "é" * 3000, "word " * 30000, "\x00 \x1c x", "日本語 текст",
            "same text here", "same text here"]
