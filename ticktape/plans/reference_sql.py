"""DuckDB SQL stating what several reports return, kept beside the plans.

The files in ``sql/`` read the tables as views named ``ticker``,
``feed_frames``, ``minute_partials`` and ``feed_subscriptions`` and return
timestamps as naive UTC. They are an independent statement of each result,
used to test the Spark plans, not a way to run them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL of ``sql/<name>.sql``."""
    return resources.files("ticktape.plans").joinpath("sql", f"{name}.sql").read_text()
