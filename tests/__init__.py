"""Tests for the claims library."""

import pytest

pytest.register_assert_rewrite("tests.support")
