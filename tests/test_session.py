"""Session helpers under jobs that start side by side."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from cuvee.session import ship_package


def test_jobs_that_start_together_ship_the_package_once():
    shipped = []

    def add(path: str) -> None:
        time.sleep(0.2)
        shipped.append(path)

    session = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="started-together", addPyFile=add))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(ship_package, [session] * 4))
    assert len(shipped) == 1
