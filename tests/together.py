"""Run small Spark jobs concurrently, since a single job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor

NUM_THREADS = 6


def run_concurrently(func, keys):
    """Call ``func`` for each key in a thread pool and return the completed futures by key."""
    with ThreadPoolExecutor(NUM_THREADS) as pool:
        return {key: pool.submit(func, key) for key in sorted(keys)}
