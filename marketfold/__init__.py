"""marketfold: market data, portfolio analytics and news sentiment as Spark DataFrame jobs.

Every operator is a plain function from DataFrames (and keyword parameters) to a lazy DataFrame, so
Catalyst plans each job end to end. Sub-packages:

- ``sources``    reading the landed tables and CSV / JDBC edges
- ``functions``  column expressions shared by the operators (cleaning, text, formatting)
- ``operators``  the analytics: prices, returns, panel moments, portfolios, optimisation, sentiment
- ``plans``      named jobs that read a folder of tables and run one analysis end to end
- ``streaming``  Structured Streaming versions of the quote and price refresh jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks run on executors where the package
    is not installed (it can still be shipped with ``--py-files`` or installed for speed)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
