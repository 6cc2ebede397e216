"""Every query with a SQL statement of its result agrees with DuckDB running that SQL.

Runs on the smallest sample scale and on the odd tables (NULLs, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from compare import differences, duckdb_tables
from tallyframe.plans import estimates, ledger, lines, loans, reminders, revenue, sales, streams, warehouse

MODULES = [revenue, lines, sales, warehouse, loans, reminders, ledger, estimates, streams]

CASES = sorted(
    (module.__name__.rsplit(".", 1)[-1], name)
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
)
BY_NAME = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}


def test_every_module_has_statements():
    assert len(CASES) >= 70


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
@pytest.mark.parametrize("module_name,constant", CASES)
def test_query_matches_sql(spark, request, folder_name, module_name, constant):
    folder = request.getfixturevalue(folder_name)
    module = BY_NAME[module_name]
    query = getattr(module, constant[: -len("_SQL")].lower())
    con = duckdb_tables(folder)
    assert differences(query(spark, folder), con, getattr(module, constant)) == []
