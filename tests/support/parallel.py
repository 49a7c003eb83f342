"""Run slow parametrized test cases concurrently, since a single case leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_concurrently(request, run_case):
    """Submit ``run_case`` with the parameters of each selected test that uses the calling fixture.

    For module-scoped fixtures. Yields futures keyed by parameter values, ordered by parameter name.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [dict(sorted(item.callspec.params.items())) for item in test_items]
    executor = ThreadPoolExecutor(max_workers=6)
    futures = {
        tuple(case.values()): executor.submit(run_case, **case) for case in cases
    }
    yield futures
    executor.shutdown(cancel_futures=True)
