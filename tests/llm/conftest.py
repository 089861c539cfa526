from tests.conftest import spark  # the session all tests share

__all__ = ["spark"]
