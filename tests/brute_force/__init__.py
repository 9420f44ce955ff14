"""Row-by-row reference implementations of the queries that cannot be expressed in SQL.

Each takes a data directory and returns plain Python rows.
"""

from tests.brute_force import curation, groups, intake, pages, store
from wattledger.plans.catalog import discover_queries

BRUTE_FORCE = {
    name: getattr(module, name)
    for name in discover_queries()
    for module in (curation, groups, intake, pages, store)
    if hasattr(module, name)
}
