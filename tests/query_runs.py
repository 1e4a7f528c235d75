"""Discover the built-in queries and run them all against one data directory."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

from loglode import queries
from tests.support import run_sql

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, "loglode.queries.")
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
SQL = {
    name[:-4].lower(): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}


class QueryRuns:
    """Results of every query and its reference SQL. Exceptions are deferred until the result is accessed.

    Queries run concurrently because Spark planning dominates their runtime on small tables.
    """

    def __init__(self, spark, data_dir):
        self.folder = data_dir
        with ThreadPoolExecutor(6) as pool:
            self._actual = {
                name: pool.submit(self._run, query, spark, data_dir)
                for name, query in QUERIES.items()
            }
            self._expected = {
                name: pool.submit(run_sql, sql, data_dir) for name, sql in SQL.items()
            }

    def actual(self, name):
        """Return the query's result as an Arrow table."""
        return self._actual[name].result()

    def expected(self, name):
        """Return the column names and rows produced by the query's reference SQL."""
        return self._expected[name].result()

    @staticmethod
    def _run(query, spark, data_dir):
        return query(spark, data_dir).toArrow()
