"""Helpers for building test feeds and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
