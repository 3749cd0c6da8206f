"""Plain SQL statements of what some jobs compute, for checking them.

Each ``.sql`` file here states one job's result over the input tables
registered as views under their own names (``edi_messages``, ``rule_files``).
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def read_sql(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
