"""Run small queries concurrently, since each spends most of its time in single-threaded planning."""

from concurrent.futures import ThreadPoolExecutor


def run_per_param_concurrently(request, param_name, action):
    """Yield `action` futures keyed by each value of `param_name` in the module's selected tests."""
    tests = [item for item in request.session.items if item.module is request.module]
    values = dict.fromkeys(test.callspec.params[param_name] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {value: pool.submit(action, value) for value in values}
