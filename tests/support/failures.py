"""Fault injection helpers for failing a job at a chosen point."""

import itertools
from pkgutil import resolve_name
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a job failure in a test."""


def fail_on_nth_call(function_name, n=1):
    """Return a patch that makes a function fail on its ``n``-th call and run normally otherwise."""
    original = resolve_name(function_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise InjectedFailure(function_name)
        return original(*args, **kwargs)

    return patch(function_name, wrapper)
