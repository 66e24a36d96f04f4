"""Pure-Python reference implementations of the queries, test tables and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
